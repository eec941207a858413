"""Named queries over the laboratory's tables, each a function of ``(spark, tables_dir)``.

A query that wraps a job writes to a new directory under ``spark.checkpoint.dir`` and returns the stored output.
Queries with a SQL equivalent have a ``.sql`` file of the same name in the same directory; see ``statements``.
"""

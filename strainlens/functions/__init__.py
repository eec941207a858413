"""Scalar helper functions.

Most take and return Spark SQL expression strings, for use in ``selectExpr``, ``where`` and
``expr``. They use only built-in functions and are independent of the session time zone and ANSI mode.
``batches``, ``letters``, ``packing``, ``extension`` and ``unitigs`` contain the numpy routines for per-base processing.
"""

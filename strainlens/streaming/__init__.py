"""Structured Streaming jobs over Parquet files that land in an arrival folder.

Each job stores its tables and its streaming checkpoint in one output folder. All writes are idempotent, so a
micro-batch that Spark replays after a restart is applied exactly once.
"""

"""Queries that replay a table through a streaming job."""

"""Batch job entry points. Each takes its inputs and output locations, and is safe to rerun after an interruption."""

"""Queries for nearest-neighbour search, clustering and model training."""

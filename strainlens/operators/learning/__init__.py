"""Nearest-neighbour search, clustering and prediction based on the primary read screen."""

"""Cohort-level queries across samples, runs and time."""

"""Operators for aligned reads, from validation and duplicate marking to variant calling and strain analysis."""

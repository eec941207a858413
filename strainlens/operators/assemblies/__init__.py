"""Genome assembly from reads, and evaluation of assemblies against references."""

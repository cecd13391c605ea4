"""Operators: pure DataFrame transformations over the source tables."""

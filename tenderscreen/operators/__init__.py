"""Operators: DataFrame transformations, grouped by analysis topic."""

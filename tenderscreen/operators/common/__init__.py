"""Skew-resistant joins, window functions, pair generation and graph algorithms."""

"""Joins, window functions and graph algorithms that stay balanced under key skew."""

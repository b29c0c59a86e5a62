"""Joins, window functions and graph traversals that stay parallel under data skew."""

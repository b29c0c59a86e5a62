"""Readers for raw log files and the tables derived from them."""

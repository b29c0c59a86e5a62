"""Batch jobs over the log tables.

Every job takes a SparkSession and a table `source` (see `sources.tables.read_table`) and returns a
DataFrame. Jobs that write tables also take an `output_dir`, the location of their `storage.Store`.
"""

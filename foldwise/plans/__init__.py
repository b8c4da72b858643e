"""Batch jobs. Each takes a SparkSession and a data directory, and returns its main result as a DataFrame."""

"""Predefined queries. Each takes a SparkSession and a data directory, reads input tables and returns a DataFrame."""

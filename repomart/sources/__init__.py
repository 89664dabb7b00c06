"""I/O for input tables, delivered CSV files, the warehouse and scratch storage."""

"""Batch jobs. Each reads and writes only the warehouse, so it can be run or rerun independently."""

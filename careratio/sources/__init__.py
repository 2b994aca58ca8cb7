"""Readers and writers: input tables, CSV files, the warehouse, databases and scratch space."""

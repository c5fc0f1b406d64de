"""Readers and writers: input tables, CSV files, databases and atomically published results."""

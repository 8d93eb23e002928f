"""Readers: stored tables, the weather lake, CSV files and feed files."""

"""Readers and writers for tables, raw record files, paired CSV files and versioned outputs."""

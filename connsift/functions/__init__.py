"""Column expressions: they work on one row and start no job."""

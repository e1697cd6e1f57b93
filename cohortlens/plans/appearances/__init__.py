"""Column definitions, profiling and data quality checks for the ``appearances`` table."""

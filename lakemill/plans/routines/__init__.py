"""Apply SQL and Python user-defined functions (UDFs) to tables."""

"""Column functions: native Spark expressions that never start a Python worker."""

"""Column expressions built from native Spark functions. None of them starts a Python worker."""

"""Column expressions built from native Spark functions. They never raise on malformed input."""

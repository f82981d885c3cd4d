"""Column expressions built from Spark functions. They never raise on invalid values."""

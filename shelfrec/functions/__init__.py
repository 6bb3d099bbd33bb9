"""Column expressions that stay inside Spark's JVM (no Python UDFs)."""

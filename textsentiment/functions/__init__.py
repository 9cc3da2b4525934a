"""Column expressions: everything here runs inside Spark's JVM, with no Python UDF."""

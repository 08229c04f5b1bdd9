"""Table-level jobs built from Spark DataFrame operations."""

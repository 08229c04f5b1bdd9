"""End-to-end jobs. Each job function takes a SparkSession and the folder holding the
staging tables (``<folder>/<table>.parquet``) and returns a DataFrame."""

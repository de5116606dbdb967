"""Read-only reports. Each takes a SparkSession and the directory of the bank tables and returns a DataFrame."""

"""End-to-end jobs. Each takes a SparkSession and the folder holding the tables."""

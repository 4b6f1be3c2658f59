"""End-to-end jobs.  Each takes a SparkSession and the folder holding the input
tables, reads what it needs and returns the result DataFrame (lazily)."""

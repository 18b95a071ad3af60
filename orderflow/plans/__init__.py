"""Named jobs: each takes a SparkSession and a table folder and returns a DataFrame."""

"""Named jobs of the loader. Each takes a SparkSession and the folder holding the input tables
and returns a DataFrame; monitoring jobs are plain aggregations, loading jobs write tables."""

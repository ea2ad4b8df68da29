"""Built-in queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that run a job write to a new directory under `spark.checkpoint.dir`. To choose the directory, call the
job directly or use the CLI. Most queries have a reference implementation in an adjacent `.sql` file.
"""

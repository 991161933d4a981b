"""Named queries over a directory of input tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that run a job create a new lake under `spark.checkpoint.dir` and return the job's output.
Queries that can be expressed in SQL have a DuckDB equivalent in `<name>.sql` in the same directory.
"""

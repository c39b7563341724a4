"""Named queries: each takes a SparkSession and the landing directory, and returns a DataFrame.

A query that wraps a job runs the actual job in a new workspace under ``spark.checkpoint.dir`` and
returns the output it wrote. Where a result can be expressed in SQL, a ``.sql`` file of the same
name sits next to the query, and the tests assert that both give the same result.
"""

"""Named queries, each a function that takes a Spark session and a directory of Parquet extracts.

Queries that write data run the production jobs against a scratch warehouse under
`spark.checkpoint.dir` and read their results back from it. They therefore also serve as a dry run
of a load or build on real data. The extracts are never modified.
"""

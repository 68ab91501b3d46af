"""Job entry points. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write output also take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `*_sql` modules contain equivalent DuckDB reference queries that the
tests use to verify job results.
"""

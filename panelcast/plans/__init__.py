"""Jobs that forecast sale requests per district, built from the generic operators.

Each job takes a SparkSession and the source table directory, and returns a DataFrame. Jobs that write output
also take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.

Each `*_sql.py` module provides DuckDB reference queries to validate the jobs in the corresponding module.
"""

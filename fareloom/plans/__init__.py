"""Runnable jobs that connect input tables, operators and output tables.

Every job takes a SparkSession and the input directory, and returns a DataFrame. Jobs that write
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each job module has a companion ``*_sql`` module with reference queries in plain DuckDB SQL, which
are not designed to scale. The tests compare the results of the two.
"""

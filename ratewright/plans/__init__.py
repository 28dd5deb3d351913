"""Predefined jobs. Each takes a SparkSession and a source directory and returns a DataFrame.

Jobs that write tables also take `output_dir`. If omitted, they write to a new directory under
``spark.checkpoint.dir``, which is useful when only the returned DataFrame is needed.

Each module has a companion `<module>_sql` with equivalent DuckDB reference queries. The queries
share no code with the jobs and validate them independently on data that fits on one machine.
"""

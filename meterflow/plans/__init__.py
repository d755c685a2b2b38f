"""Named queries. Each takes ``(spark, data_dir)``, runs one job on the tables in that directory and returns its result.

Queries never modify their input: all output is written to a new directory under ``spark.checkpoint.dir``.
Each module has a companion ``*_sql.py`` with DuckDB reference SQL, and the tests compare the results of the two.
"""

"""Predefined jobs that run on a directory of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output, such as a
quarantine table, a model or a report, also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs that take ``num_classes`` fail if the data has a different class count.

Each module has a ``*_sql`` counterpart with DuckDB reference queries that the tests compare against.
"""

"""Ready-to-run jobs over a directory of Parquet tables; see ``sources.tables`` for their schemas.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also take an
``output`` directory, which defaults to scratch space under ``spark.checkpoint.dir``.
The ``*_sql`` modules provide reference SQL for the tests, where the results can be expressed in SQL.
"""

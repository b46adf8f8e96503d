"""Jobs and reports, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains the tables defined in ``streamledger.sources.tables``. Jobs that write data
also take an ``output`` directory, and resume where they stopped when rerun with the same one. By
default they write to a new directory under ``spark.checkpoint.dir``.

Most functions have a matching ``NAME_SQL`` constant: a DuckDB reference query for the same
result, written for clarity rather than scale. The tests compare the two.
"""

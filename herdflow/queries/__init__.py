"""Predefined queries over a folder of Parquet tables, each called as ``query(spark, data_dir)``.

Queries that persist data write to a new folder under ``spark.checkpoint.dir`` and return the stored
data. The ``*_sql`` modules define equivalent queries in DuckDB SQL, and the tests compare the
results.
"""

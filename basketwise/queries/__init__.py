"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that write output use a new scratch directory and leave ``data_dir`` untouched. Where a query can be expressed
in SQL, an adjacent ``*_SQL`` constant holds the DuckDB equivalent, and the tests compare the two results.
"""

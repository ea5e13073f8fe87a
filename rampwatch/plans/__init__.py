"""Predefined jobs that read a data directory, compose operators and return the result.

Every job is called as ``job(spark, data_dir)``, where ``data_dir`` contains ``<table>.parquet`` for
each input table. Jobs that write output also accept an ``output_dir``, which defaults to a
new directory under ``spark.checkpoint.dir``.

A job module's companion ``<module>_sql`` contains reference queries in plain DuckDB SQL. The tests
compare job results against these queries; the jobs never run them.
"""

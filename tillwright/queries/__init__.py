"""Ready-to-run queries over a directory of raw exports.

Each query is a function of ``(spark, data_dir)`` that applies operators to the tables and returns
monetary values as doubles. Most have a matching ``<NAME>_SQL`` constant with equivalent DuckDB SQL,
which is not optimized for scale. The tests verify each query against its reference SQL.
"""

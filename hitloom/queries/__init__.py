"""Named queries: functions that take ``(spark, data_dir)`` and compute one result from a directory of tables.

Most modules have a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as an independent
reference implementation.
"""

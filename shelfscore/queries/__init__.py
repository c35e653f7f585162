"""Query functions that take ``(spark, data_dir)`` and read a directory of ``NAME.parquet`` tables.

Queries that wrap a whole job run it and write its outputs to a scratch directory under the shared
checkpoint directory. The ``*_sql`` modules define the equivalent DuckDB SQL for tests.
"""

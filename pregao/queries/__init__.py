"""Named queries: each is a function of (spark, source_dir) returning a DataFrame.

``source_dir`` is a folder holding the input tables as ``<name>.parquet``. Modules ending in
``_sql`` hold DuckDB SQL stating what the queries of the module beside them return; the test
suite compares the two.
"""

"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

``data_dir`` is an export directory or a store. Jobs that write also take ``store_dir``; see
``hazeline.sources.store.open_store``. The ``sql`` directory holds equivalent DuckDB queries,
used as an independent reference implementation in tests.
"""

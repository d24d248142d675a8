"""Built-in jobs and reports over an exported dataset, each a function of ``(spark, data_dir)``.

The dataset is read-only. Jobs that create tables or views use a temporary warehouse.
The ``sql`` folder holds DuckDB reference implementations of many queries, used by the tests.
"""

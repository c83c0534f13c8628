"""Named jobs over the shop, search, keyspace, replication and workload tables.

Each job is ``fn(spark, tables_dir) -> DataFrame`` where ``tables_dir`` holds one
``<table>.parquet`` per input table.
"""

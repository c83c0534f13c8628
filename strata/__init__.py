"""strata: relational, document, key-value and change-log analytics on Spark.

Every job is a function from DataFrames (or a table directory) to a DataFrame,
built from the DataFrame / Spark SQL / Structured Streaming APIs so that
Catalyst plans it and the work spreads over the cluster.

Sub-packages:

* ``functions``  column expressions (tokenising, markup stripping, hashing, JSON).
* ``operators``  reusable table operators (search, upserts, replays, histories...).
* ``sources``    readers for table folders, bulk request bodies, foreign databases.
* ``plans``      the named jobs over the shop, search, keyspace and replication tables.
* ``streaming``  the same jobs run incrementally with checkpoints.
"""

__version__ = "0.1.0"

"""lodgeframe: hotel operations analytics on Apache Spark.

The package turns the raw feeds of a hotel operations system (rooms, bookings,
guests, staff, departments and their change and event feeds) into reports,
lookups and new table snapshots. Everything is expressed with the DataFrame
API so that Catalyst can prune, push down and plan the work:

* ``sources``   - declared schemas, typed loads and snapshot writers
* ``functions`` - reusable Column expressions (text dates, trimming, ids, rates)
* ``operators`` - DataFrame-in, DataFrame-out building blocks
* ``plans``     - runnable jobs ``(spark, data_dir, **params) -> DataFrame``
* ``streaming`` - Structured Streaming jobs with restartable checkpoints
"""

__version__ = "0.1.0"

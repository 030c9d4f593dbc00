"""Occupancy monitoring and peak-activity analytics on Spark.

The package turns landed server-list responses into poll summaries, decides
quota-limited threshold alerts, renders and parses poller logs, and builds
peak-activity reports (by hour and weekday, by server and by month), in batch
and as Structured Streaming jobs.

Layout:

* ``sources``   - table readers, snapshot landing, payload decoding, log scans
* ``functions`` - column expressions (log parsing, payload checks, texts)
* ``operators`` - ``DataFrame -> DataFrame`` building blocks
* ``sinks``     - idempotent writers for outbox, ledger, logs and reports
* ``plans``     - whole jobs over a folder of tables, one per named query
* ``streaming`` - checkpointed streaming versions of the jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

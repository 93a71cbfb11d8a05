"""edgelens: CDN edge access-log analytics on Apache Spark.

The package turns raw log records (JSON envelopes from a message topic, or
archived text lines) into typed request tables, enriches them with the owning
customer, client browser and operating system, province and ISP, and builds
per-minute and per-day traffic reports.  The same DataFrame operators serve
batch backfills and Structured Streaming jobs.

Layout:

* ``edgelens.functions`` - column expressions (parsing, time buckets, IPv4,
  user-agent rules).  Pure Spark SQL expressions, no Python UDFs.
* ``edgelens.sources`` - readers for the log topic, the day-partitioned
  archive and the dimension tables, all with explicit schemas.
* ``edgelens.operators`` - ``DataFrame -> DataFrame`` building blocks:
  envelope unwrapping, validation, owner and IP-range lookups, reports.
* ``edgelens.sinks`` - report, document, topic and archive writers.
* ``edgelens.streaming`` - micro-batch jobs built from the operators.
* ``edgelens.plans`` - end-to-end jobs that read a folder of tables and
  return the finished result, one function per job.
"""

__version__ = "0.1.0"

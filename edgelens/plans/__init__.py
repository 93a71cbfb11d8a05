"""End-to-end jobs: each reads a folder of tables and returns its result.

Every job function takes ``(spark, folder)`` where ``folder`` holds the
input tables as ``<name>.parquet`` (``log_envelopes``, ``archive_lines``,
``domain_owners``, ``ip_ranges``, ``province_vocab``, ``isp_vocab``).
Jobs that write (sinks, streams, backfills) write under a fresh folder in
the cluster's checkpoint location and return what they read back.
"""

"""logtable: keyed event logs and changelog tables as Spark DataFrame jobs.

The library reads exported topic logs (one Parquet table per topic), cleans and
re-keys their records, reduces a log to the latest value per key, keeps counts
right when values change or are deleted, folds transactions into balances
exactly once, and enriches events from a table that keeps changing.

Layout:

* ``sources``   -- declared schemas, batch and streaming readers, sinks.
* ``functions`` -- Column expressions: tokenizing, vote parsing, JSON decoding,
  instant formatting, binary wire encoding, enrichment text.
* ``operators`` -- DataFrame -> DataFrame building blocks: record de-duplication,
  latest-per-key tables, skew-safe running scans, retraction rows, lookup and
  as-of joins, consumer positions.
* ``plans``     -- the batch jobs, one function per job taking
  ``(spark, base_dir)`` where ``base_dir`` holds ``<table>.parquet`` folders.
* ``streaming`` -- the Structured Streaming jobs with checkpointed state.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

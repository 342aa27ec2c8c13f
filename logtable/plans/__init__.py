"""Batch jobs. Each job is a function ``(spark, base_dir) -> DataFrame``, where
``base_dir`` holds one ``<table>.parquet`` dataset per table."""

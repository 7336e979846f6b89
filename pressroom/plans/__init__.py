"""Build and report jobs.  Each public job takes ``(spark, base_dir)`` where
``base_dir`` holds the input tables as ``<name>.parquet``, and returns a
DataFrame; the DataFrame-level logic lives next to it for reuse."""

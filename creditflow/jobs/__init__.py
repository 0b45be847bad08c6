"""Ready-to-run jobs.

Each job takes ``(spark, tables_dir)``: ``tables_dir`` holds the base tables as
``<name>.parquet`` (outbox_rows, publisher_requests, push_requests, raw_log,
staging_state, quarantine_log, audit_log). Jobs that write tables write them
under a fresh folder of the shared workspace (``spark.checkpoint.dir``) and
return what they wrote, read back.
"""

"""creditflow: a Spark-native pipeline for credit-evaluation change events.

Change events arrive as JSON envelopes (from a database outbox, a publisher
webhook or push deliveries). They are decoded, parsed, validated, logged raw
or quarantined, flattened into typed columns, reduced to the latest version of
every evaluation and merged into a current-state staging table. Analytics and
machine-learning tables are rebuilt from that staging state, and every step is
audited.

Layout:

* ``functions``  - column expressions (JSON scalars, safe casts, UTC calendar).
* ``sources``    - table schemas and readers, the table store, outbox/push codecs.
* ``operators``  - pure ``DataFrame -> DataFrame`` transformations.
* ``plans``      - composite batch jobs that read and write tables.
* ``streaming``  - the Structured Streaming consumer and streaming reports.
* ``jobs``       - ready-to-run jobs taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"

"""delayline: Spark-native ingestion and analytics for a transit delay fact stream.

The package publishes a Parquet fact table to a message topic as JSON, decodes the
topic with Structured Streaming into typed rows, lands them in a serving table, and
computes the audits, time series and summaries a dashboard needs.  Every operator is
a DataFrame transformation, so Catalyst plans, prunes and distributes the work.

Layout:

* ``schema``      -- the 14-column fact schema and the topic envelope.
* ``session``     -- session defaults and a per-run workspace under the checkpoint dir.
* ``functions``   -- column-level helpers: time arithmetic, JSON codec, NaN-aware measures,
                     ordered scans over file order.
* ``sources``     -- tables, topics (Kafka or a Parquet message log) and serving tables.
* ``operators``   -- batch operators: summaries, audits, data quality, analytics.
* ``streaming``   -- Structured Streaming aggregations over a topic.
* ``plans``       -- composite dataflows: publish, ingest, exactly-once and restart.
* ``jobs``        -- ready-to-run jobs taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"

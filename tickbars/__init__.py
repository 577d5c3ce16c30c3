"""Daily market-bar analytics on Spark.

The package turns one-minute price records ("ticks") from a REST provider into
clean, deduplicated ticks, daily open/high/low/close bars and a published daily
price fact, together with the ingestion jobs that feed the append-only raw table
and the data-quality checks that guard publication.

Layout:

* ``functions`` - column expressions (symbol normalization, exact decimals, JSON text).
* ``operators`` - DataFrame -> DataFrame transformations (cleaning, bars, checks,
  audits, analytics, sketches, models).
* ``sources``   - readers and writers at the edges (provider responses, landing zone,
  raw table).
* ``plans``     - composed batch jobs (build and publish, daily run, replay, backfill).
* ``streaming`` - Structured Streaming versions of the loading and cleaning jobs.
* ``runs``      - one function per named dataset, taking ``(spark, tables_dir)``.
"""

__all__ = ["session"]

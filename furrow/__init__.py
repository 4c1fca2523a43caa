"""furrow: panel time-series analytics for daily commodity prices on Spark.

The library is a set of composable ``DataFrame -> DataFrame`` functions:

* ``furrow.sources``   - parse landed feed payloads into typed tables, and write them back
  (partitioned saves, idempotent range reloads, report exports).
* ``furrow.functions`` - shared column expressions: price text, unit parsing, guarded rolling
  frames, average ranks, latest-row-per-key, run labelling.
* ``furrow.operators`` - the item x day mart, leak-free features, walk-forward backtests,
  decision metrics, live scoring, data-quality monitors, series profiles and market-panel statistics.
* ``furrow.plans``     - named jobs that read a folder of tables and compose the operators.
* ``furrow.streaming`` - incremental ingestion of landed price payloads with Structured Streaming.
"""

__version__ = "0.1.0"

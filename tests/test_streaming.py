"""Streaming ingestion: each landed file is parsed once, with the batch parser's results."""

import os
import tempfile

from furrow.sources import feeds
from furrow.streaming import ingest


def test_landed_files_are_ingested_once(spark, sf_small):
    feed = spark.read.parquet(os.path.join(sf_small, "price_feed.parquet"))
    first, second = feed.randomSplit([0.5, 0.5], seed=7)
    base = tempfile.mkdtemp(prefix="stream-test-")
    landing, table, ckpt = f"{base}/landing", f"{base}/obs", f"{base}/ckpt"
    first.write.parquet(f"{landing}/batch=1")

    def run():
        q = ingest.start_observation_ingest(ingest.price_feed_stream(spark, f"{landing}/*"), table, ckpt)
        q.awaitTermination(300)

    run()
    n1 = spark.read.parquet(table).count()
    assert n1 == feeds.price_feed_ingest(first).count()
    run()  # nothing new landed: nothing is appended
    assert spark.read.parquet(table).count() == n1
    second.write.parquet(f"{landing}/batch=2")
    run()
    got = spark.read.parquet(table)
    assert got.count() == feeds.price_feed_ingest(feed).count()
    assert "loaded_at" in got.columns and "price_month" in got.columns

"""Incremental ingestion of landed daily-price responses with Structured Streaming.

Landed responses arrive as Parquet files (one row per response: request_id, fetched_at, item_code,
kind_code, start_day, end_day, http_status, payload) in a landing folder.  The stream parses every
new file with the same column expressions as the batch parser, stamps ``loaded_at`` and appends to
the month-partitioned observation table.  The file sink and its checkpoint make each landed file
count exactly once, also when an executor or the driver is lost mid-batch.  Late corrections are
simply newer rows: readers take the current view (latest ``loaded_at`` per observation key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.session import work_dir
from furrow.sources import feeds, sinks

LANDED_PRICE_FEED_SCHEMA = ("request_id bigint, fetched_at timestamp, item_code string, kind_code string, "
                            "start_day string, end_day string, http_status bigint, payload string")


def price_feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """New landed responses under ``landing_dir`` as a stream of typed observations with ``loaded_at``."""
    raw = spark.readStream.schema(LANDED_PRICE_FEED_SCHEMA) \
        .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    obs = feeds.price_feed_ingest(raw).withColumn("loaded_at", F.current_timestamp())
    return obs.drop("request_id").withColumn(sinks.PARTITION_COL, F.trunc("price_date", "month"))


def start_observation_ingest(stream: DataFrame, table_path: str, checkpoint_path: str | None = None,
                             available_now: bool = True, interval: str = "10 minutes") -> StreamingQuery:
    """Append the parsed stream to the month-partitioned table at ``table_path``.

    ``checkpoint_path`` defaults to a folder named after the table under the shared work folder.
    ``available_now`` processes everything landed so far and stops (a scheduled daily run);
    otherwise the query keeps running with the given trigger interval.
    """
    if checkpoint_path is None:
        name = table_path.rstrip("/").split("/")[-1]
        checkpoint_path = f"{work_dir(stream.sparkSession)}/stream-{name}"
    writer = stream.writeStream.format("parquet").outputMode("append") \
        .option("path", table_path).option("checkpointLocation", checkpoint_path) \
        .partitionBy(sinks.PARTITION_COL)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()

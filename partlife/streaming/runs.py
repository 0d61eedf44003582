"""Streaming completeness check that marks sync runs as ready for detail refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.service import FEEDS
from partlife.sources.backups import filter_by_feeds
from partlife.sources.responses import is_feed_delivered
from partlife.sources.tables import stream_table
from partlife.storage.keyed_table import KeyedTable
from partlife.storage.scratch import new_scratch_path
from partlife.streaming.runner import upsert_stream


def find_complete_runs(requests: DataFrame) -> DataFrame:
    """Return runs with all four feeds delivered. Streaming state holds four timestamps per run."""
    arrival_aggs = (
        F.min(F.when(F.col("feed") == feed, F.col("logged_at"))).alias(feed)
        for feed in FEEDS
    )
    released_at = F.greatest(*FEEDS)
    last_feed = F.least(*(F.when(F.col(feed) == released_at, feed) for feed in FEEDS))
    return (
        filter_by_feeds(requests.filter(is_feed_delivered()), FEEDS)
        .groupBy("run_id")
        .agg(F.min("user_id").alias("user_id"), *arrival_aggs)
        .dropna(subset=FEEDS)
        .select(
            "run_id",
            "user_id",
            F.least(*FEEDS).alias("first_landed_at"),
            released_at.alias("released_at"),
            last_feed.alias("last_feed"),
        )
    )


def stream_run_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mark each sync run as ready for detail refresh once all four feeds are delivered."""
    table = KeyedTable(spark, output or new_scratch_path(spark, "run-gate"), ["run_id"])
    complete_runs = find_complete_runs(stream_table(spark, data_dir, "feed_requests"))
    upsert_stream(complete_runs, table)
    return table.read_or_empty(complete_runs.schema)

"""Spark session creation and utilities."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Keep the last value of a duplicate JSON key instead of treating the object as malformed.
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    ALLOW_DUPLICATE_KEYS_SETTING: "true",
    "spark.ui.enabled": "false",
    # Set for user SQL; the library's results do not depend on the session time zone.
    "spark.sql.session.timeZone": "UTC",
    # Use small input splits: JSON bodies compress about 10x and are expensive to parse.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams accept arbitrarily late data, so keep their unbounded state on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative jobs repeatedly generate the same code, so reuse it from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults, overridden by `settings`."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("partlife").config(map=options).getOrCreate()
    tune_local_shuffle_partitions(spark)
    return spark


def tune_local_shuffle_partitions(spark: SparkSession) -> None:
    """Use one shuffle partition per core in local mode, unless explicitly configured.

    AQE coalesces small partitions, but not for streaming state or buckets.
    """
    context = spark.sparkContext
    if (
        context.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS, context.defaultParallelism)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


@contextmanager
def setting_by_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a config value unless it is already set on the session."""
    is_unset = spark.conf.get(key, None) is None
    if is_unset:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(key)


def use_zstd_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily default Parquet compression to Zstandard.

    Zstandard halves the size of hex IDs, which Snappy does not compress.
    """
    return setting_by_default(spark, "spark.sql.parquet.compression.codec", "zstd")


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys for the whole session.

    Readers call this because Spark has no per-expression option for it.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that Catalyst can optimize as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Straggler tasks would otherwise leave most of the cluster idle. The actions inherit the
    caller's job group and tags, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

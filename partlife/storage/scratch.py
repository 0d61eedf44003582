"""Intermediate results, materialized on shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from functools import cache
from threading import Lock
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from partlife.session import setting_by_default
from partlife.storage.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Delete shuffle files when their query ends instead of waiting for JVM garbage collection.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_app_scratch_folders: dict[str, str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return checkpoint_dir or tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder, cleaned up when the application ends."""
    shared_dir = _get_shared_folder(spark)
    if shared_dir not in _app_scratch_folders:
        _app_scratch_folders[shared_dir] = str(
            Location(spark, shared_dir).make_temporary_folder("partlife")
        )
    return f"{_app_scratch_folders[shared_dir]}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, rows_per_file: int = 0) -> DataFrame:
    """Write `rows` to scratch storage and read them back to truncate their lineage.

    Parquet works better than `checkpoint()` here: downstream steps get column pruning and are
    planned with the actual size instead of an estimate inflated by every join. The upstream
    shuffle files are no longer needed after the write, so they are deleted immediately.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    with setting_by_default(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.option("maxRecordsPerFile", rows_per_file).parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_lazily(build_df: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Return a getter that materializes the DataFrame on first call. Concurrent callers block."""
    lock = Lock()
    materialize_once = cache(lambda: materialize(build_df()))

    def get_materialized() -> DataFrame:
        with lock:
            return materialize_once()

    return get_materialized


def discard(*dfs: DataFrame) -> None:
    """Delete the scratch files of `materialize` results that will not be read again.

    Any other DataFrame is ignored, including one derived from a materialized result.
    """
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            Location(df.sparkSession, path).remove_if_temporary()


def materialize_with_metric(
    rows: DataFrame, metric: Column, rows_per_file: int = 0
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and compute the aggregate `metric` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric.alias("measure")), rows_per_file
    )
    return materialized_df, observation.get["measure"]

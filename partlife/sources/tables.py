"""Readers for the raw tables, each a Parquet file or folder at `<data_dir>/<name>.parquet`."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from partlife.session import allow_duplicate_json_keys, empty_table
from partlife.sources.schemas import TABLE_SCHEMAS
from partlife.storage.location import Location

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Snapshot:
    """Input to a conversion: the current lists and the detail store.

    In the raw tables, null represents a missing key and is replaced by the field's default. A JSON
    reader can apply a default itself and list the field in `explicit_nulls` to preserve its nulls.
    """

    bike_list: DataFrame
    component_list: DataFrame
    details: DataFrame
    explicit_nulls: tuple[str, ...] = ()

    @property
    def spark(self) -> SparkSession:
        return self.details.sparkSession


def read_table(
    spark: SparkSession, data_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read a raw table. With `missing_ok`, a missing table logs a warning and is read as empty."""
    allow_duplicate_json_keys(spark)
    location = Location(spark, f"{data_dir}/{name}.parquet")
    if missing_ok and not location.exists():
        log.warning("%s is missing and counts as empty", location)
        return empty_table(spark, TABLE_SCHEMAS[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(str(location))


def read_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    """Read the three conversion input tables. Any may be missing, but `data_dir` must exist."""
    if not Location(spark, data_dir).exists():
        raise FileNotFoundError(f"There is no input folder {data_dir}")
    table_names = ("bike_list", "component_list", "component_details")
    return Snapshot(
        *(read_table(spark, data_dir, name, missing_ok=True) for name in table_names)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Read a raw table as a streaming file source."""
    allow_duplicate_json_keys(spark)
    # Use a glob so the path can match either a single file or a folder.
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )

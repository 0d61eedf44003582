"""Streaming jobs over component list backups, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.operators.keyed import first_per_key, lookup, union_all
from partlife.service import COMPONENT_FEEDS, METRES_PER_KM, RETIRED
from partlife.session import run_concurrently, empty_table
from partlife.sources.backups import (
    extract_backup_records,
    extract_component_attributes,
    explode_file_elements,
    filter_by_feeds,
    get_quarantine_rows,
)
from partlife.sources.tables import stream_table
from partlife.storage.keyed_table import DELETED, KeyedTable
from partlife.storage.scratch import discard, materialize, new_scratch_path
from partlife.streaming.runner import process_available_batches

_INVENTORY_KEY = ("user_id", "type", "status")
_INVENTORY_SCHEMA = """
    user_id STRING, type STRING, status STRING, components BIGINT, total_km DOUBLE,
    subtotals ARRAY<STRUCT<exponent: BIGINT, members: BIGINT, units: DECIMAL(38, 0)>>
"""
# Scale factor that converts a double's significand to an exact integer.
_UNITS_PER_POWER = 2**53


def _stream_component_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_feeds(
        stream_table(spark, data_dir, "list_backups"), COMPONENT_FEEDS
    )


def find_unretirements(listings: DataFrame) -> DataFrame:
    """Find each component's first unretirement from (`component_id`, `taken_at`, `feed`) rows."""
    retirements = (
        listings.filter(F.col("feed") == RETIRED)
        .groupBy("component_id")
        .agg(
            F.min("taken_at").alias("retired_seen_at"),
            F.max("taken_at").alias("last_retired"),
        )
    )
    return (
        lookup(
            listings.filter(F.col("feed") != RETIRED),
            retirements,
            ["component_id"],
            "inner",
        )
        .filter("taken_at > retired_seen_at")
        .groupBy(*retirements.columns)
        # Break timestamp ties by feed: "installed" sorts before "not_installed".
        .agg(F.min(F.struct("taken_at", "feed")).alias("back"))
        .selectExpr(
            "component_id",
            "retired_seen_at",
            "back.taken_at AS back_seen_at",
            "back.feed AS back_status",
            "last_retired > back.taken_at AS retired_again",
        )
    )


def stream_unretire_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain one alert per component that became active again after being retired.

    A late file can backdate the retirement and therefore the unretirement. The job stores each
    component's full status history and recomputes alerts for the components in each micro-batch.
    """
    root = output or new_scratch_path(spark, "unretirements")
    listings = extract_backup_records(_stream_component_files(spark, data_dir))
    listings = listings.selectExpr("id AS component_id", "taken_at", "feed")
    history_table = KeyedTable(
        spark, f"{root}/history", listings.columns, lookup_by=["component_id"]
    )
    alerts_table = KeyedTable(spark, f"{root}/alerts", ["component_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df.distinct())
        history_df = history_table.read_or_empty(listings.schema, keys=batch_df)
        run_concurrently(
            spark,
            lambda: history_table.merge(batch_df, batch_id),
            lambda: alerts_table.merge(
                find_unretirements(batch_df.unionByName(history_df)), batch_id
            ),
        )
        discard(batch_df)

    process_available_batches(listings, root, process_batch)
    return alerts_table.read_or_empty(
        find_unretirements(empty_table(spark, listings.schema)).schema
    )


def apply_inventory_deltas(inventory: DataFrame, deltas: DataFrame) -> DataFrame:
    """Update inventory groups from deltas that add or remove `km` (`members` is 1 or -1).

    Floating-point subtraction would accumulate rounding errors, and one extreme outlier would
    erase the rest of its group's total. Each group instead stores exact integer `subtotals`, one
    per binary exponent of its distances, so its other components do not need to be rescanned.
    """
    exponent = "IF(km = 0, 0, least(floor(log2(abs(km))), 1024))"
    scaled_significand = (
        f"try_cast(km / pow(2, exponent) * {_UNITS_PER_POWER} AS BIGINT)"
    )
    scaled_deltas = deltas.withColumn(
        "exponent", F.when(F.isnotnull("km"), F.expr(exponent))
    ).selectExpr(
        *_INVENTORY_KEY,
        "exponent",
        "members",
        f"members * coalesce({scaled_significand}, bigint(sign(km))) AS units",
    )
    subtotals = (
        union_all(
            [scaled_deltas, inventory.select(*_INVENTORY_KEY, F.inline("subtotals"))]
        )
        .groupBy(*_INVENTORY_KEY, "exponent")
        .agg(F.sum("members").alias("members"), F.sum("units").alias("units"))
    )
    has_members = F.col("members") > 0
    subtotal = F.struct("exponent", "members", "units")
    km = F.expr(f"double(units) / {_UNITS_PER_POWER} * pow(2, exponent)")
    return (
        subtotals.groupBy(*_INVENTORY_KEY)
        .agg(
            F.sum("members").alias("components"),
            F.sum(F.when(has_members, km)).alias("total_km"),
            F.collect_list(F.when(has_members, subtotal)).alias("subtotals"),
        )
        .withColumn(DELETED, F.col("components") == 0)
    )


def stream_inventory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain inventory totals by account, type and status from each component's latest record."""
    root = output or new_scratch_path(spark, "inventory")
    components_table = KeyedTable(spark, f"{root}/components", ["id"])
    inventory_table = KeyedTable(spark, f"{root}/stock", _INVENTORY_KEY)
    quarantine_table = KeyedTable(spark, f"{root}/quarantine", ["file_id", "pos"])

    def update_inventory(elements: DataFrame, batch_id: int) -> None:
        records = elements.filter("id IS NOT NULL").selectExpr(
            "id",
            "struct(taken_at, file_id, pos) AS version",
            "user_id",
            "type",
            "feed AS status",
            f"distance / {METRES_PER_KM} AS km",
        )
        stored_df = components_table.read_or_empty(records.schema, keys=records)
        updates = materialize(
            first_per_key(records, ["id"], F.desc("version"))
            .join(stored_df.selectExpr("id", "struct(*) AS stored"), "id", "left")
            .filter("stored IS NULL OR version > stored.version")
        )
        retractions = updates.filter("stored IS NOT NULL").selectExpr(
            "stored.*", "-1 AS members"
        )
        deltas = retractions.unionByName(
            updates.drop("stored").withColumn("members", F.lit(1))
        )
        # Merge the totals first: a replay needs the old component records to compute retractions.
        inventory_table.merge(
            apply_inventory_deltas(
                inventory_table.read_or_empty(_INVENTORY_SCHEMA, keys=deltas), deltas
            ),
            batch_id,
        )
        components_table.merge(updates.drop("stored"), batch_id)
        discard(updates)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        elements = materialize(
            explode_file_elements(batch_df)
            .withColumns(extract_component_attributes())
            .drop("record", "name")
        )
        run_concurrently(
            spark,
            lambda: update_inventory(elements, batch_id),
            lambda: quarantine_table.merge(get_quarantine_rows(elements), batch_id),
        )
        discard(elements)

    process_available_batches(
        _stream_component_files(spark, data_dir), root, process_batch
    )
    return inventory_table.read_or_empty(_INVENTORY_SCHEMA).drop("subtotals")

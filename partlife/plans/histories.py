"""Installation histories: ordering, installation periods and component placements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.functions.names import null_if_empty
from partlife.functions.times import parse_timestamp, null_if_unset
from partlife.operators.graph.search import find_first_roots
from partlife.operators.keyed import first_per_key, without_repeats
from partlife.service import BIKE_TARGET, COMPONENT_TARGET
from partlife.storage.scratch import materialize

TARGET_FIELDS = ("component_id", "target_type", "target_id", "bike_id")
TIME_FIELDS = ("added_at", "removed_at")


def explode_history_entries(details: DataFrame, *fields: str) -> DataFrame:
    """Return one row per history entry with the given fields, including duplicates and null ids.

    `place` (file name, then position) defines the history order, and `account` is the file's
    owner. Selecting fields explicitly enables nested column pruning, which Spark cannot apply
    once whole structs are exploded.
    """
    field_paths = ", ".join(f"installations.{name}" for name in fields)
    entries = details.selectExpr(
        "file_name",
        "user_id AS account",
        f"posexplode(arrays_zip({field_paths})) AS (pos, entry)",
    )
    return entries.selectExpr("struct(file_name, pos) AS place", "account", "entry.*")


def deduplicate_installations(details: DataFrame, *fields: str) -> DataFrame:
    """Return the first history entry for each installation `id`, with the given extra fields."""
    entries = explode_history_entries(details, *dict.fromkeys(["id", *fields]))
    return first_per_key(entries.filter("id IS NOT NULL"), ["id"], "place")


def deduplicate_installations_low_shuffle(
    details: DataFrame, *fields: str
) -> DataFrame:
    """Deduplicate installations, shuffling only duplicate ids at the cost of two extra scans."""
    entries = explode_history_entries(details, *dict.fromkeys(["id", *fields]))
    return without_repeats(entries.filter("id IS NOT NULL"), ["id"], "place")


def is_open() -> Column:
    """Return whether an installation was never removed."""
    return null_if_unset("removed_at").isNull()


def _with_targets(installations: DataFrame) -> DataFrame:
    """Drop rows with no component and add mutually exclusive `on_bike` and `on_carrier` columns."""
    target_type = F.col("target_type")
    return installations.filter("component_id IS NOT NULL").withColumns(
        {
            "on_bike": F.when(target_type == BIKE_TARGET, null_if_empty("bike_id")),
            "on_carrier": F.when(
                target_type == COMPONENT_TARGET, null_if_empty("target_id")
            ),
        }
    )


def get_mounts(installations: DataFrame) -> DataFrame:
    """Return the installations that mount a component on a target: `on_bike` or `on_carrier`."""
    return _with_targets(installations).filter(
        "coalesce(on_bike, on_carrier) IS NOT NULL"
    )


def get_installation_periods(details: DataFrame, *fields: str) -> DataFrame:
    """Return the installations with a valid period from `start_at` to `end_at` (null if open)."""
    return (
        deduplicate_installations(details, "component_id", *TIME_FIELDS, *fields)
        .withColumns(
            {
                "start_at": parse_timestamp("added_at"),
                "end_at": parse_timestamp("removed_at"),
            }
        )
        .filter("component_id IS NOT NULL AND start_at IS NOT NULL")
        .filter(is_open() | F.expr("end_at > start_at"))
    )


def get_first_install_times(details: DataFrame) -> DataFrame:
    """Return each component's earliest installation time as (`id`, `first_install`)."""
    return (
        deduplicate_installations(details, "component_id", "added_at")
        .groupBy(F.col("component_id").alias("id"))
        .agg(F.min(parse_timestamp("added_at")).alias("first_install"))
        .dropna()
    )


def placements(installations: DataFrame) -> DataFrame:
    """Each component's `bike_id` and `parent_component_id`, from stored unique installations.

    The bike is the first one found by trying the component's installations in history order,
    through any number of carriers. Dates play no part, so retired components keep a bike. The
    parent is the target of the first installation on a component, even one that leads nowhere.
    """
    # Mounts rarely cross accounts, so the account is a good locality key for the graph search.
    edges = _with_targets(installations).withColumnsRenamed(
        {
            "component_id": "node",
            "on_carrier": "parent",
            "on_bike": "root",
            "account": "neighbourhood",
        }
    )
    parent_order = F.when(F.col("target_type") == COMPONENT_TARGET, F.col("place"))
    first_parent = F.min_by("target_id", parent_order).alias("parent_component_id")
    return find_first_roots(edges, first_parent).selectExpr(
        "node AS component_id", "root AS bike_id", "parent_component_id"
    )


def get_placements_from_details(details: DataFrame) -> DataFrame:
    """Compute `placements` directly from the detail store."""
    return placements(
        materialize(deduplicate_installations(details, *TARGET_FIELDS).drop("id"))
    )

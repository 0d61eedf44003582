"""Normalize a snapshot of nested, overlapping records into six flat base tables."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.functions.documents import default_if_absent, parse_payload, string_at
from partlife.functions.names import null_if_empty
from partlife.functions.times import null_if_unset
from partlife.functions.usage import extract_measures
from partlife.operators.keyed import with_column_once
from partlife.operators.open_columns import extract_extra_entries, get_fixed_columns
from partlife.plans.histories import get_placements_from_details
from partlife.plans.lists import get_component_candidates, is_installed
from partlife.sources.records import extract_strings
from partlife.sources.schemas import INSTALLATION_FIELDS, TAG_LISTS
from partlife.sources.tables import Snapshot

BASE_TABLES = (
    "bikes",
    "bike_usage",
    "bike_strava",
    "components",
    "component_usage",
    "installations",
)
PROFILE_FIELDS = ("strava_id", "brand_name", "model_name")
USAGE_TYPES = {"current": "usage", "initial": "initial_usage"}

# A payload can overwrite the key columns of its row. This lineage struct, which is stored but hidden
# from users, preserves the source record's `id` and, for a component, its `usage_type`.
SOURCE_COLUMN = "_source"


def get_source_column(table: DataFrame) -> str | None:
    """Return the actual name of `SOURCE_COLUMN`, if present. A payload key may force a rename."""
    return next(
        (name for name in get_fixed_columns(table) if name.startswith(SOURCE_COLUMN)),
        None,
    )


def drop_source_column(table: DataFrame) -> DataFrame:
    """Drop the lineage column to produce the user-facing base table."""
    source_col = get_source_column(table)
    return table.drop(source_col) if source_col else table


def _with_default(
    name: str, default: Column, explicit_nulls: Collection[str]
) -> Column:
    return (
        F.col(name) if name in explicit_nulls else F.coalesce(name, default).alias(name)
    )


def build_bikes(
    unique_bikes: DataFrame, explicit_nulls: Collection[str] = ()
) -> DataFrame:
    """Build one row per bike. Unlike components, bikes keep the unset sentinel in `retired_at`."""
    return unique_bikes.select(
        "id",
        "name",
        "user_id",
        _with_default("is_default", F.lit(False), explicit_nulls),
        "picture_attachment_id",
        "picture_url",
        "retired_at",
    )


def _build_payload_columns(
    keys: dict[str, str], fields: dict[str, Column]
) -> list[Column]:
    """Build a table's columns from `payload`: keys, known fields, then the extra entries.

    `keys` maps each key column to the fallback column used when the payload lacks that key.
    """
    key_values = {
        name: default_if_absent(
            "payload",
            f"$.{name}",
            string_at("payload", f"$.{name}"),
            F.col(fallback_col),
        )
        for name, fallback_col in keys.items()
    }
    known_columns = key_values | fields
    return [
        *(value.alias(name) for name, value in known_columns.items()),
        extract_extra_entries("payload", known_columns),
    ]


def _parse_bike_payloads(
    unique_bikes: DataFrame, payload_col: str, fields: dict[str, Column]
) -> DataFrame:
    return (
        with_column_once(unique_bikes, "payload", parse_payload(payload_col))
        .filter("payload IS NOT NULL")
        .select(
            *_build_payload_columns({"bike_id": "id"}, fields),
            F.struct("id").alias(SOURCE_COLUMN),
        )
    )


def bike_usage(unique_bikes: DataFrame) -> DataFrame:
    """Build one row per bike with a non-empty usage payload."""
    return _parse_bike_payloads(unique_bikes, "usage", extract_measures("payload"))


def build_bike_profiles(unique_bikes: DataFrame) -> DataFrame:
    """Build one row per bike with a non-empty linked profile."""
    return _parse_bike_payloads(
        unique_bikes, "strava_bike", extract_strings("payload", *PROFILE_FIELDS)
    )


def merge_records(
    bike_list: DataFrame, component_list: DataFrame, ids: DataFrame | None = None
) -> DataFrame:
    """Merge component records into one row per `id` in one shuffle, optionally limited to `ids`.

    All fields come from the component's first record, including the parsed payloads `current`
    and `initial`. Embedded copies are often less complete than listed ones, so a payload missing
    from the first record falls back to the first installed listing that has it. `is_contested`
    flags ids that have multiple records, at least one of which is not marked as installed.
    """
    candidates = get_component_candidates(bike_list, component_list).filter(
        "id IS NOT NULL"
    )
    if ids is not None:
        candidates = candidates.join(ids, "id", "semi")
    payloads = {name: parse_payload(column) for name, column in USAGE_TYPES.items()}
    candidates = candidates.withColumns(payloads)
    is_installed_listing = is_installed() & ~F.col("is_embedded")

    def coalesce_payload(name: str) -> Column:
        fallback = F.min_by(
            name, F.when(is_installed_listing & F.isnotnull(name), F.col("precedence"))
        )
        return F.coalesce(F.min_by(name, "precedence"), fallback)

    # Aggregate large columns separately so they can be pruned from queries that do not use them.
    small_fields = F.struct(
        "name", "type", "user_id", "status", "retired_at", "bike_id", "is_embedded"
    )
    merged = candidates.groupBy("id").agg(
        F.min_by(small_fields, "precedence").alias("first"),
        F.min_by("notes", "precedence").alias("notes"),
        *(coalesce_payload(name).alias(name) for name in USAGE_TYPES),
        F.min("precedence").alias("precedence"),
        ((F.count("*") > 1) & ~F.every(is_installed())).alias("is_contested"),
    )
    return merged.select("first.*", "*").drop("first")


def with_placement(records: DataFrame, placements_df: DataFrame) -> DataFrame:
    """Settle `bike_id`, `parent_component_id` and `retired_at` of merged records.

    A copy embedded in a bike is directly on that bike whatever its history says. All others take
    their bike and parent from `placed`, the result of `placements`.
    """
    placements_df = placements_df.selectExpr(
        "component_id AS id", "bike_id AS found", "parent_component_id"
    )
    return records.join(placements_df, "id", "left").withColumns(
        {
            "bike_id": F.expr("IF(is_embedded, bike_id, found)"),
            "parent_component_id": F.expr("IF(is_embedded, NULL, parent_component_id)"),
            "retired_at": null_if_unset("retired_at"),
        }
    )


def components(
    records: DataFrame, placements_df: DataFrame, explicit_nulls: Collection[str] = ()
) -> DataFrame:
    """Build one row per component from merged records and their placements."""
    return with_placement(records, placements_df).select(
        "id",
        "name",
        "type",
        _with_default("notes", F.lit(""), explicit_nulls),
        "user_id",
        "status",
        "bike_id",
        "parent_component_id",
        "retired_at",
    )


def build_components(snapshot: Snapshot) -> DataFrame:
    """Build the components table directly from a snapshot."""
    records = merge_records(snapshot.bike_list, snapshot.component_list)
    return components(
        records, get_placements_from_details(snapshot.details), snapshot.explicit_nulls
    )


def component_usage(records: DataFrame) -> DataFrame:
    """Build one row per component and usage type that has a payload in the merged records."""
    payloads_by_type = F.create_map(
        *(arg for name in USAGE_TYPES for arg in (F.lit(name), name))
    )
    keys = {"component_id": "id", "usage_type": "usage_type"}
    source_col = F.struct("id", "usage_type").alias(SOURCE_COLUMN)
    return (
        records.select("id", F.explode(payloads_by_type).alias("usage_type", "payload"))
        .filter("payload IS NOT NULL")
        .select(*_build_payload_columns(keys, extract_measures("payload")), source_col)
    )


def build_installations(history: DataFrame) -> DataFrame:
    """Build the table of deduplicated installations, with blanks as null and tag lists as JSON.

    A null tag list becomes an empty list. Lists read from JSON are already text and are unchanged.
    """
    array_columns = [
        name
        for name, dtype in history.dtypes
        if name in TAG_LISTS and dtype != "string"
    ]
    return history.withColumns(
        {
            "bike_id": null_if_empty("bike_id"),
            "removed_at": null_if_unset("removed_at"),
            **{
                name: F.coalesce(F.to_json(name), F.lit("[]")) for name in array_columns
            },
        }
    ).select(*INSTALLATION_FIELDS)

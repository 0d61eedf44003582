"""Parsing for list files: rows whose `body` should be a JSON array of bikes or components."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.functions.documents import (
    is_array,
    is_object,
    json_type,
    number_at,
    parse_array,
    parse_records_with_all_keys,
    string_at,
)
from partlife.operators.keyed import with_column_once, first_per_key
from partlife.service import BIKES, COMPONENT_FEEDS
from partlife.session import run_concurrently
from partlife.sources.records import (
    parse_bike_record,
    parse_component_record,
    extract_strings,
)
from partlife.sources.tables import Snapshot
from partlife.storage.scratch import materialize


def filter_by_feeds(files: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Return the rows that belong to one of the given feeds."""
    return files.filter(F.col("feed").isin(*feeds))


def parse_files(files: DataFrame, with_bikes: bool = False) -> DataFrame:
    """Replace `body` with parsed `elements`, or with a `reason` and raw `content` on failure.

    A bike's embedded components can exceed the variant size limit. If `with_bikes` is set, each
    element is a struct of `record` and `members`, which holds the components of an oversized bike.
    """
    body = F.col("body")
    elements = (
        parse_records_with_all_keys(body, "components")
        if with_bikes
        else parse_array(body)
    )
    error_reason = (
        F.when(F.coalesce(F.trim("body"), F.lit("")) == "", "empty_body")
        .when(is_object("body"), "not_an_array")
        .when(is_array("body"), "element_too_large")
        .otherwise("malformed_array")
    )
    parse_failed = F.isnull("elements")
    return (
        with_column_once(files, "elements", elements)
        .withColumns(
            {
                "reason": F.when(parse_failed, error_reason),
                "content": F.when(parse_failed, F.col("body")),
            }
        )
        .drop("body")
    )


def explode_file_elements(files: DataFrame, with_bikes: bool = False) -> DataFrame:
    """Parse each file once and explode it to one row per element, or a single row if it has none.

    Each element has a `pos`, its JSON as `record`, and an `id`. Unparseable files and elements
    that are not objects with a string ID get a null `id`, a `reason` and their raw `content`.
    `with_bikes` adds the `members` column described in `parse_files`.
    """
    parsed = parse_files(files, with_bikes)
    elements = parsed.select("*", F.posexplode_outer("elements").alias("pos", "record"))
    if with_bikes:
        element = F.col("record")
        elements = elements.withColumns(
            {"record": element.record, "members": element.members}
        )
    is_invalid = F.expr("pos IS NOT NULL AND id IS NULL")
    error_reason = F.when(json_type("record") == "object", "missing_id").otherwise(
        "not_an_object"
    )
    return with_column_once(
        elements.drop("elements"), "id", string_at("record", "$.id")
    ).withColumns(
        {
            "reason": F.when(is_invalid, error_reason).otherwise(F.col("reason")),
            "content": F.when(is_invalid, F.to_json("record")).otherwise(
                F.col("content")
            ),
        }
    )


def get_quarantine_rows(elements: DataFrame) -> DataFrame:
    """Return the rows from `explode_file_elements` that should be quarantined."""
    return elements.filter("reason IS NOT NULL").select(
        "file_id", "pos", "user_id", "feed", "taken_at", "reason", "content"
    )


def extract_backup_records(files: DataFrame, with_bikes: bool = False) -> DataFrame:
    """Return the file columns plus `pos`, `record` and `id` for each object with a string ID."""
    return (
        explode_file_elements(files, with_bikes)
        .filter("id IS NOT NULL")
        .drop("reason", "content")
    )


def extract_component_attributes(record: str = "record") -> dict[str, Column]:
    """Extract the component fields used by the history reports: `name`, `type` and `distance`."""
    return {
        **extract_strings(record, "name", "type"),
        "distance": number_at(record, "$.usage.distance"),
    }


def get_component_observations(files: DataFrame) -> DataFrame:
    """Return the last backup record for each component ID and `taken_at`."""
    records = extract_backup_records(
        filter_by_feeds(files, COMPONENT_FEEDS)
    ).withColumns(extract_component_attributes())
    latest_records = first_per_key(
        records, ["id", "taken_at"], F.desc("file_id"), F.desc("pos")
    )
    return latest_records.selectExpr(
        "id AS component_id", "taken_at", "feed AS status", "name", "type", "distance"
    )


def build_snapshot_from_elements(
    elements: DataFrame, details: DataFrame, explicit_nulls: tuple[str, ...]
) -> Snapshot:
    """Build a `Snapshot` from list elements with `feed`, `list_pos` and `record` columns.

    The parsed lists are materialized because a conversion reads each one twice.
    """

    def materialize_list(feeds: Sequence[str], record: Column) -> DataFrame:
        parsed = filter_by_feeds(elements, feeds).select(
            "list_pos", "feed", record.alias("typed")
        )
        return materialize(parsed.select("list_pos", "feed", "typed.*"))

    members = "members" if "members" in elements.columns else None
    bike_list, component_list = run_concurrently(
        details.sparkSession,
        lambda: materialize_list([BIKES], parse_bike_record("record", members)),
        lambda: materialize_list(COMPONENT_FEEDS, parse_component_record("record")),
    )
    return Snapshot(bike_list, component_list, details, explicit_nulls)

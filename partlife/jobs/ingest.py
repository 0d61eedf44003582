"""Parse raw JSON bodies into typed rows and quarantine unreadable input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.functions.documents import (
    entries_at,
    json_at,
    json_type,
    number_at,
    parse_array,
    string_at,
)
from partlife.functions.names import null_if_empty
from partlife.functions.times import null_if_unset
from partlife.service import BIKES, COMPONENT_FEEDS, HISTORY_ENDPOINT
from partlife.sources.backups import (
    explode_file_elements,
    filter_by_feeds,
    get_quarantine_rows,
)
from partlife.sources.records import (
    extract_embedded_components,
    extract_is_default,
    extract_notes,
    extract_strings,
)
from partlife.sources.responses import has_success_status
from partlife.sources.schemas import INSTALLATION_TEXT_FIELDS, TAG_LISTS
from partlife.sources.tables import read_table
from partlife.storage.releases import publish_table
from partlife.storage.scratch import materialize


def _quarantine_invalid_records(
    elements_df: DataFrame, quarantine_path: str | None
) -> DataFrame:
    """Quarantine invalid records and return the valid ones, parsing the files only once."""
    materialized_df = materialize(elements_df)
    publish_table(get_quarantine_rows(materialized_df), "quarantine", quarantine_path)
    return materialized_df.filter("id IS NOT NULL")


def read_component_backups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per component record in the list backups. `output` is the quarantine path."""
    files_df = filter_by_feeds(
        read_table(spark, data_dir, "list_backups"), COMPONENT_FEEDS
    )
    fields = {
        **extract_strings("record", "name", "type"),
        "notes": extract_notes("record"),
        "retired_at": null_if_unset(string_at("record", "$.retired_at")),
        "has_usage": F.coalesce(
            F.size(entries_at("record", "$.usage")) > 0, F.lit(False)
        ),
        "distance": number_at("record", "$.usage.distance"),
        "initial_distance": number_at("record", "$.initial_usage.distance"),
    }
    parsed_df = explode_file_elements(files_df).withColumns(fields).drop("record")
    return _quarantine_invalid_records(parsed_df, output).select(
        "file_id", "pos", "feed", "id", *fields
    )


def read_bike_backups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one row per component embedded in a backed-up bike, or one row if the bike has none.

    `output` is the quarantine path.
    """
    files_df = filter_by_feeds(read_table(spark, data_dir, "list_backups"), [BIKES])
    embedded_components = F.when(
        F.isnotnull("id"), extract_embedded_components("record", "members")
    )
    bike_fields = {
        "bike_name": string_at("record", "$.name"),
        "is_default": extract_is_default("record"),
        "retired_at": string_at("record", "$.retired_at"),
        "brand_name": string_at("record", "$.strava_bike.brand_name"),
    }
    component_fields = {
        "component_id": string_at("component", "$.id"),
        "component_type": string_at("component", "$.type"),
        "component_distance": number_at("component", "$.usage.distance"),
    }
    parsed_df = (
        explode_file_elements(files_df, with_bikes=True)
        .withColumns(bike_fields)
        .select(
            "*",
            F.posexplode_outer(embedded_components).alias("component_pos", "component"),
        )
        .withColumns(component_fields)
        .drop("record", "members", "component")
    )
    return _quarantine_invalid_records(parsed_df, output).selectExpr(
        "file_id",
        "pos AS bike_pos",
        "component_pos",
        "id AS bike_id",
        *bike_fields,
        *component_fields,
    )


def read_history_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per installation in the successful history responses.

    A missing tag list becomes `[]`, while an explicit JSON null becomes the string `null`.
    """
    responses_df = (
        read_table(spark, data_dir, "detail_responses")
        .filter((F.col("endpoint") == HISTORY_ENDPOINT) & has_success_status())
        .select("response_id", "body")
        .distinct()
    )
    entries_df = responses_df.select(
        "response_id", F.posexplode(parse_array("body")).alias("pos", "entry")
    )
    fields = extract_strings(
        "entry", *(name for name in INSTALLATION_TEXT_FIELDS if name != "user_id")
    )
    fields |= {
        "bike_id": null_if_empty(fields["bike_id"]),
        "removed_at": null_if_unset(fields["removed_at"]),
        **{
            name: F.coalesce(json_at("entry", f"$.{name}"), F.lit("[]"))
            for name in TAG_LISTS
        },
    }
    return (
        entries_df.filter(json_type("entry") == "object")
        .withColumns(fields)
        .drop("entry")
    )

"""Snapshot data quality checks: missing fields, duplicate ids and orphaned foreign keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.operators.keyed import union_all
from partlife.plans.histories import explode_history_entries
from partlife.plans.lists import get_component_candidates, get_listings
from partlife.plans.screening import ScreenedSnapshot
from partlife.service import INSTALLED, REQUIRED_FIELDS
from partlife.sources.schemas import COMPONENT_FIELDS, INSTALLATION_FIELDS
from partlife.sources.tables import Snapshot

PRIMARY_KEYS = dict.fromkeys(("bikes", "components", "installations"), "id")
# The foreign key columns that reference each table's id.
FOREIGN_KEYS = {
    "bikes": (
        "bike_usage.bike_id",
        "bike_strava.bike_id",
        "components.bike_id",
        "installations.bike_id",
    ),
    "components": (
        "components.parent_component_id",
        "component_usage.component_id",
        "installations.component_id",
    ),
}


def _get_listed_records(
    bike_list: DataFrame, component_list: DataFrame
) -> dict[str, DataFrame]:
    """Return list records by source, with `location`, `pos` and the containing row's `account`."""
    location_exprs = ("user_id AS account", "string(list_pos) AS location")
    null_pos = "int(NULL) AS pos"
    embedded = bike_list.selectExpr(
        *location_exprs, "posexplode(components) AS (pos, record)"
    )
    return {
        "bike": bike_list.selectExpr(*location_exprs, null_pos, "*"),
        "embedded": embedded.select("account", "location", "pos", "record.*"),
        "listed": component_list.selectExpr(*location_exprs, null_pos, "*"),
    }


def _get_stored_records(
    documents: DataFrame, entries: DataFrame
) -> dict[str, DataFrame]:
    """Return documents and history entries in the same format as `_get_listed_records`.

    `documents` must have `account`, `file_name` and `id` columns.
    """
    return {
        "detail": documents.selectExpr(
            "string(file_name) AS location", "int(NULL) AS pos", "*"
        ),
        "installation": entries.selectExpr(
            "string(place.file_name) AS location", "place.pos", "*"
        ),
    }


def find_incomplete_records(snapshot: Snapshot) -> DataFrame:
    """Return the `account`, location and `missing_fields` of records that lack a required field."""
    documents = snapshot.details.selectExpr(
        "user_id AS account", "file_name", "component.id"
    )
    entries = explode_history_entries(
        snapshot.details, *REQUIRED_FIELDS["installation"]
    )
    listed_records = _get_listed_records(snapshot.bike_list, snapshot.component_list)
    return _check_required_fields(
        listed_records | _get_stored_records(documents, entries)
    )


def _check_required_fields(records_by_source: Mapping[str, DataFrame]) -> DataFrame:
    def list_missing_fields(fields: Sequence[str]) -> Column:
        return F.concat_ws(",", *(F.when(F.isnull(name), name) for name in fields))

    return union_all(
        records.select(
            "account",
            F.lit(source).alias("source"),
            "location",
            "pos",
            list_missing_fields(REQUIRED_FIELDS[source]).alias("missing_fields"),
        )
        for source, records in records_by_source.items()
    ).filter("missing_fields != ''")


def find_duplicate_ids(snapshot: Snapshot, per_account: bool = False) -> DataFrame:
    """Return the `relation`, `id` and `occurrences` of each duplicate primary key.

    A component is expected to appear both in its bike and in the installed list, so all such copies
    count as one occurrence. With `per_account`, each `account` is checked separately.
    """
    records = _get_listed_records(snapshot.bike_list, snapshot.component_list)

    def select_keys(df: DataFrame, relation: str, is_mergeable: Column) -> DataFrame:
        return df.select(
            "account",
            F.lit(relation).alias("relation"),
            "id",
            is_mergeable.alias("merges"),
        )

    all_keys = union_all(
        [
            select_keys(records["bike"], "bikes", F.lit(False)),
            select_keys(records["embedded"], "components", F.lit(True)),
            select_keys(
                get_listings(records["listed"]),
                "components",
                F.col("feed") == INSTALLED,
            ),
            select_keys(
                explode_history_entries(snapshot.details, "id"),
                "installations",
                F.lit(False),
            ),
        ]
    )
    return (
        all_keys.filter("id IS NOT NULL")
        .groupBy(*(["account"] if per_account else []), "relation", "id")
        .agg(F.expr("count_if(NOT merges) + int(bool_or(merges)) AS occurrences"))
        .filter("occurrences > 1")
    )


def find_invalid_records(snapshot: ScreenedSnapshot) -> tuple[DataFrame, DataFrame]:
    """Return the records rejected from the base tables (with a `reason`) and incomplete records."""
    bikes = snapshot.bike_list()
    listings = snapshot.faulty_listings()
    history_rows = snapshot.entries()
    entries = history_rows.filter("place.pos IS NOT NULL")
    documents = history_rows.filter("coalesce(place.pos, 0) = 0").selectExpr(
        "account", "place.file_name", "document_id AS id"
    )
    is_rejected = "id IS NULL OR is_repeat"
    components = get_component_candidates(bikes, listings.filter(is_rejected))

    def format_rejected(
        relation: str, df: DataFrame, location: Column, fields: Sequence[str]
    ) -> DataFrame:
        return df.select(
            F.lit(relation).alias("relation"),
            F.expr("IF(id IS NULL, 'missing_id', 'repeated_id') AS reason"),
            "id",
            F.to_json(location).alias("place"),
            F.to_json(F.struct(*fields)).alias("record"),
        )

    rejected_sources = [
        (
            "bikes",
            bikes.filter(is_rejected),
            F.struct("list_pos"),
            bikes.drop("is_repeat").columns,
        ),
        (
            "components",
            components.filter("id IS NULL OR NOT is_embedded"),
            F.col("precedence"),
            [*COMPONENT_FIELDS, "status"],
        ),
        (
            "installations",
            entries.filter(is_rejected),
            F.col("place"),
            INSTALLATION_FIELDS,
        ),
    ]
    incomplete = _check_required_fields(
        _get_listed_records(bikes, listings) | _get_stored_records(documents, entries)
    )
    return (
        union_all(format_rejected(*source) for source in rejected_sources),
        incomplete,
    )


def find_orphaned_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count `orphan_rows` for each `foreign_key` and `missing_id` absent from its parent table."""

    def select_key_values(foreign_key: str) -> DataFrame:
        table, column = foreign_key.split(".")
        return tables[table].select(
            F.lit(foreign_key).alias("foreign_key"), F.col(column).alias("missing_id")
        )

    # Aggregate first to avoid skew: the anti-join gets at most one row per foreign key and value.
    return union_all(
        union_all(select_key_values(foreign_key) for foreign_key in foreign_keys)
        .filter("missing_id IS NOT NULL")
        .groupBy("foreign_key", "missing_id")
        .agg(F.count("*").alias("orphan_rows"))
        .join(tables[parent_table].select("id"), F.expr("missing_id = id"), "anti")
        for parent_table, foreign_keys in FOREIGN_KEYS.items()
    )

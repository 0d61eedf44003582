"""Conversion job that fully refreshes the eight relations from a snapshot."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.operators.keyed import union_all
from partlife.operators.open_columns import widen
from partlife.plans.normalize import BASE_TABLES
from partlife.plans.relations import as_relations, register_views, list_relation_names
from partlife.plans.screening import ScreenedSnapshot
from partlife.plans.summary import LIFETIMES, SUMMARY, analyze_lifetimes, summarize
from partlife.plans.validation import find_invalid_records
from partlife.session import use_zstd_compression, run_concurrently
from partlife.sources.tables import Snapshot, read_snapshot
from partlife.storage.releases import Release

log = logging.getLogger(__name__)

REJECTED = "rejected_records"
INCOMPLETE = "incomplete_records"

# Files are sorted so that filters on these columns can skip most pages using Parquet statistics.
_SORT_COLUMNS = {
    "bikes": ("user_id",),
    "bike_usage": ("bike_id",),
    "bike_strava": ("bike_id",),
    "components": ("user_id", "bike_id"),
    "component_usage": ("component_id",),
    "installations": ("user_id", "bike_id"),
}


class InvalidSnapshot(ValueError):
    """Raised when a strict conversion finds a missing required field or a duplicate id."""


def convert(
    snapshot: Snapshot,
    output: str | None,
    strict: bool = False,
    run_key: str | None = None,
) -> Release:
    """Replace the relations under `output` and register them as views in the session.

    Records with a null or duplicate id are quarantined alongside the relations, and records missing
    another required field are reported there. With `strict`, either kind fails the run.

    A failed or interrupted run leaves the previous relations unchanged. Pass a `run_key` that
    identifies the input, such as the snapshot date, so that a restart with the same key reuses
    the tables that were already written.
    """
    return finish_conversion(
        snapshot, Release.draft(snapshot.spark, output, run_key), strict
    )


def finish_conversion(
    snapshot: Snapshot, draft: Release, strict: bool = False
) -> Release:
    """Run the steps of `convert` on an existing draft, which may already contain other tables."""
    with use_zstd_compression(snapshot.spark):
        stage_relations(snapshot, draft, strict)
    draft.publish()
    register_views(open_relations(draft))
    return draft


def stage_relations(snapshot: Snapshot, draft: Release, strict: bool = False) -> None:
    """Write all output tables of `convert` to the draft without publishing it."""
    stage_base_tables(snapshot, draft, strict)
    if not draft.resume(LIFETIMES):
        draft.write(LIFETIMES, analyze_lifetimes(summarize(stored_base_tables(draft))))


def stage_base_tables(snapshot: Snapshot, draft: Release, strict: bool = False) -> None:
    """Validate the input and write the base tables without publishing (first step of `convert`)."""
    screening = ScreenedSnapshot(snapshot)
    validate = partial(_validate_input, screening, draft, strict)
    missing_tables = [name for name in BASE_TABLES if not draft.resume(name)]
    write_tasks = [
        partial(write_base_table, screening, draft, name) for name in missing_tables
    ]
    if strict:
        validate()
    run_concurrently(snapshot.spark, *write_tasks, *([] if strict else [validate]))


def write_base_table(screening: ScreenedSnapshot, draft: Release, name: str) -> None:
    draft.write(
        name,
        widen(screening.base_table(name)).sortWithinPartitions(*_SORT_COLUMNS[name]),
    )


def _validate_input(screening: ScreenedSnapshot, draft: Release, strict: bool) -> None:
    table_names = (REJECTED, INCOMPLETE)
    if missing_tables := [name for name in table_names if not draft.resume(name)]:
        invalid_records = dict(zip(table_names, find_invalid_records(screening)))
        run_concurrently(
            draft.root.spark,
            *(partial(draft.write, n, invalid_records[n]) for n in missing_tables),
        )
    for name in filter(draft.row_count, table_names):
        message = f"{draft.row_count(name)} {name.replace('_', ' ')}, listed in {draft.path(name)}"
        if strict:
            raise InvalidSnapshot(message)
        log.warning(message)


def stored_base_tables(release: Release) -> dict[str, DataFrame]:
    """Read a release's six base tables as stored, in the format that `summarize` expects."""
    return {name: release.read(name) for name in BASE_TABLES}


def open_relations(release: Release) -> dict[str, DataFrame]:
    """Return a release's eight relations by name. The summary is a view over the base tables."""
    return as_relations(stored_base_tables(release), release.read(LIFETIMES))


def conversion_report(release: Release) -> DataFrame:
    """Report each relation's row count in the release and its number of rejected input records."""
    stored_rows = (
        release.read(name).selectExpr(f"'{name}' AS relation", "1L AS rows")
        for name in (*BASE_TABLES, LIFETIMES)
    )
    # Reuse the summary row counts in the lifetime table to avoid recomputing the summary's joins.
    summary_counts = release.read(LIFETIMES).selectExpr(
        f"'{SUMMARY}' AS relation", "total_components AS rows"
    )
    rejected_rows = release.read(REJECTED).selectExpr("relation", "true AS rejected")
    relation_names = list_relation_names(release.root.spark)
    return (
        union_all([relation_names, *stored_rows, summary_counts, rejected_rows])
        .groupBy("relation")
        .agg(
            F.expr("coalesce(sum(rows), 0) AS row_count"),
            F.count("rejected").alias("rejected"),
        )
    )


def convert_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the current lists and the detail store, and return the conversion report."""
    return conversion_report(convert(read_snapshot(spark, data_dir), output))

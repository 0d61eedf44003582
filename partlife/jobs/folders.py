"""Full and incremental conversion of account download folders.

`saves_df` can be the `account_files` table or the result of `read_saves` on physical folders.
"""

import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.jobs.convert import finish_conversion, stored_base_tables
from partlife.jobs.followed import IncrementalTables
from partlife.operators.keyed import lookup, union_all
from partlife.operators.open_columns import get_fixed_columns
from partlife.plans.summary import LIFETIME_KEY, LIFETIMES, summarize
from partlife.session import run_concurrently
from partlife.sources import saves as saved
from partlife.sources.tables import read_table
from partlife.storage.releases import Release
from partlife.storage.scratch import (
    materialize,
    materialize_with_metric,
    new_scratch_path,
)

log = logging.getLogger(__name__)

INVALID_FILES = "unsound_files"
LAST_FULL_CONVERSION = datetime(2025, 6, 28, tzinfo=UTC)

_CONVERTED = "converted_folders"


def convert_folders(
    saves_df: DataFrame,
    output: str | None,
    strict: bool = False,
    run_key: str | None = None,
) -> Release:
    """Rebuild the relations under `output` from all valid folders.

    A folder with a malformed list or detail file is excluded entirely, because a partial account
    would produce incorrect totals. The release's `unsound_files` table lists those files.
    """
    draft = Release.draft(saves_df.sparkSession, output, run_key)
    parsed_df = _parse(saves_df)
    if not draft.resume(INVALID_FILES):
        _quarantine(saved.unsound_files(parsed_df), draft)
    return finish_conversion(
        saved.build_snapshot_from_records(saved.get_valid_folder_records(parsed_df)),
        draft,
        strict,
    )


def convert_changed_folders(saves_df: DataFrame, root: str) -> Release:
    """Incrementally update the relations under `root`; read them with `open_incremental_relations`.

    A digest of each folder's converted saves is stored, and only folders whose digest changed are
    parsed. IDs, hierarchies and lifetime groups span folders, so `IncrementalTables` propagates
    changes across them. An interrupted run is invisible to readers, and the next run retries it.
    """
    spark = saves_df.sparkSession
    previous = Release.find(saves_df.sparkSession, root)
    tables = IncrementalTables(spark, root)
    draft = Release.draft(spark, root)
    digest = F.bit_xor(F.xxhash64("path", *saved.SAVE_ORDER)).alias("digest")
    digests_df = materialize(
        saves_df.groupBy("folder").agg(F.count("*").alias("saves"), digest)
    )
    if tables.are_in(previous):
        counts_df = (
            digests_df.union(previous.read(_CONVERTED))
            .groupBy(*digests_df.columns)
            .count()
        )
        changed_df = counts_df.filter("count = 1").select("folder").distinct()
        changed_df, changed_count = materialize_with_metric(changed_df, F.count("*"))
        if not changed_count:
            return previous
        parsed_df = _parse(saved.filter_saves_by_keys(saves_df, changed_df, ["folder"]))
        still_invalid_df = lookup(
            previous.read(INVALID_FILES), changed_df, ["folder"], "anti"
        )
        invalid_df = saved.unsound_files(parsed_df).unionByName(still_invalid_df)
        refresh_tables = partial(
            tables.update,
            changed_df,
            saved.get_valid_folder_records(parsed_df),
            previous,
            draft,
        )
    else:
        parsed_df = _parse(saves_df)
        invalid_df = saved.unsound_files(parsed_df)
        refresh_tables = partial(
            tables.rebuild, saved.get_valid_folder_records(parsed_df), draft
        )
    write_digests = partial(draft.write, _CONVERTED, digests_df)
    run_concurrently(
        spark, refresh_tables, write_digests, partial(_quarantine, invalid_df, draft)
    )
    draft.publish()
    return draft


def open_incremental_relations(release: Release) -> dict[str, DataFrame]:
    """Return the eight relations of a `convert_changed_folders` release, keyed by name."""
    return IncrementalTables(release.root.spark, str(release.root)).relations(release)


def convert_json_folders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the saved folders and return the components enriched from the other relations."""
    release = convert_folders(read_table(spark, data_dir, "account_files"), output)
    tables = stored_base_tables(release)
    installation_stats_df = (
        tables["installations"]
        .groupBy("component_id")
        .agg(F.count("*"), F.min_by("ride_tags", "id"))
        .toDF("id", "installation_count", "ride_tags")
    )
    enriched_df = (
        tables["components"]
        .join(summarize(tables).select("id", "bike", "added_at", "distance_km"), "id")
        .join(installation_stats_df, "id", "left")
    )
    bikes_df = tables["bikes"].selectExpr(
        "id AS bike_id", "is_default AS bike_is_default"
    )
    lifetimes_df = release.read(LIFETIMES).select(*LIFETIME_KEY, "total_components")
    return lookup(
        lookup(enriched_df, bikes_df, ["bike_id"]), lifetimes_df, LIFETIME_KEY
    ).selectExpr(
        *tables["components"].columns,
        "bike",
        "added_at",
        "distance_km",
        "bike_is_default",
        "coalesce(installation_count, 0) AS installation_count",
        "ride_tags",
        "total_components AS group_components",
    )


def reconvert_changed_folders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    initial_cutoff: datetime = LAST_FULL_CONVERSION,
) -> DataFrame:
    """Convert new saves incrementally and count the rows `added` and `removed` per relation.

    If `output` has no relations yet, it is first initialized from saves before `initial_cutoff`.
    """
    saves_df = read_table(spark, data_dir, "account_files")
    root = output or new_scratch_path(spark, "folders")
    before = Release.find(spark, root) or convert_changed_folders(
        saves_df.filter(F.col("saved_at") < initial_cutoff), root
    )
    after = convert_changed_folders(saves_df, root)
    releases = {"before": before, "after": after}
    row_count_dfs = (
        df.agg(F.lit(name).alias("relation"), F.count("*").alias(f"rows_{label}"))
        for label, release in releases.items()
        for name, df in open_incremental_relations(release).items()
    )
    hashes_df = union_all(
        df.select(
            F.lit(name).alias("relation"),
            F.sha2(F.to_json(F.struct(*get_fixed_columns(df))), 256).alias("content"),
            F.lit(1).alias(label),
        )
        for label, changed_dfs in zip(
            releases, IncrementalTables(spark, root).changed_parts(before, after)
        )
        for name, df in changed_dfs.items()
    )
    hash_counts_df = hashes_df.groupBy("relation", "content").agg(
        *(F.count(label).alias(label) for label in releases)
    )
    return (
        union_all([*row_count_dfs, hash_counts_df])
        .groupBy("relation")
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum("rows_after").alias("rows_after"),
            F.expr("sum(greatest(after - before, 0)) AS added"),
            F.expr("sum(greatest(before - after, 0)) AS removed"),
        )
    )


def _parse(saves_df: DataFrame) -> DataFrame:
    parsed_df, _ = run_concurrently(
        saves_df.sparkSession,
        lambda: materialize(
            saved.parse_folder_files(saved.get_current_files(saves_df))
        ),
        lambda: saved.warn_of_missing_lists(saves_df),
    )
    return parsed_df


def _quarantine(unsound: DataFrame, draft: Release) -> None:
    draft.write(INVALID_FILES, unsound)
    if invalid_count := draft.row_count(INVALID_FILES):
        log.warning(
            "The folders of %d unsound files are left out: %s",
            invalid_count,
            draft.path(INVALID_FILES),
        )

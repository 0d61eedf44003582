"""Sync job for the account download folders that the folder conversion reads.

Input folders are never modified. A sync reads only the component list files and publishes its
changes as edits: the documents it writes and the files it supersedes.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.functions.documents import elements_at, number_at, string_at
from partlife.operators.keyed import first_per_key, lookup
from partlife.plans import refresh
from partlife.service import COMPONENT_FEEDS
from partlife.session import run_concurrently
from partlife.sources import saves as saved
from partlife.sources.folders import DETAIL_FOLDER, LIST_FILES
from partlife.sources.records import parse_detail_record
from partlife.sources.tables import read_table
from partlife.storage.folder_copies import write_folders
from partlife.storage.folder_edits import with_edits, write_edits
from partlife.storage.releases import Release
from partlife.storage.scratch import materialize

FOLDERS = "folders"
DEFERRED = "held_back"
COUNTERS = "counters"
OUTCOMES = "outcomes"

_DETAIL_KEY = ["folder", "file_name"]
_DOCUMENT_TEMPLATE = '{"component": %s, "installations": %s}'


@dataclass(frozen=True)
class FolderPlan:
    """The input `saves`, per-file `actions`, and deferred (`held_back`) folders with a `reason`."""

    saves: DataFrame
    actions: DataFrame
    held_back: DataFrame


def plan_folders(saves_df: DataFrame, requests_df: DataFrame) -> FolderPlan:
    """Plan each folder's refresh from its own lists and file names, without applying changes.

    A folder is deferred if its sync run is missing a list or one of its component lists is invalid.
    IDs containing a slash are skipped because they cannot be used in a detail file name.
    """
    runs_df = saves_df.groupBy("folder").agg(F.max("run_id").alias("run_id"))
    files_df = saved.with_file_roles(
        saved.get_latest_saves(saves_df).filter("NOT is_removal")
    )
    list_saves_df = saves_df.filter(
        F.col("path").isin([LIST_FILES[feed] for feed in COMPONENT_FEEDS])
    )
    lists_df = saved.parse_folder_files(saved.get_current_files(list_saves_df))
    lists_df = materialize(
        lists_df.select(
            *saved.FILE_KEY, "feed", "is_sound", "pos", "component.id", "component.type"
        )
    )

    run_status_df = refresh.check_run_completeness(requests_df).select(
        "run_id", "is_complete"
    )
    invalid_df = (
        saved.unsound_files(lists_df)
        .groupBy("folder")
        .agg(F.min("path").alias("unsound"))
    )
    defer_reason = F.when(
        F.expr("is_complete IS NOT TRUE"), "its run is incomplete"
    ).otherwise(F.concat("unsound", F.lit(" is unsound")))
    folders_df = lookup(runs_df, run_status_df, ["run_id"]).join(
        invalid_df, "folder", "left"
    )
    folders_df = materialize(
        folders_df.select("folder", "run_id", defer_reason.alias("reason"))
    )

    eligible_df = lookup(
        lists_df, folders_df.filter("reason IS NULL"), ["folder"], "inner"
    )
    eligible_df = eligible_df.filter(~F.col("id").contains("/")).withColumnRenamed(
        "pos", "list_pos"
    )
    actions_df = refresh.plan_refresh(eligible_df, files_df, within=["folder"])
    return FolderPlan(saves_df, actions_df, folders_df.filter("reason IS NOT NULL"))


def sync_folders(
    plan: FolderPlan,
    responses_df: DataFrame,
    output: str | None,
    as_folders: bool = False,
) -> Release:
    """Execute a plan and publish its edits. Use `with_edits` to read the refreshed folders.

    The release also contains per-folder `counters`, the deferred (`held_back`) folders, and the
    `outcomes` of all files in the plan. For tools that need physical files, `as_folders` also
    writes a full refreshed copy under the release's `folders` path.
    """
    fetched_df = materialize(
        refresh.join_fetch_outcomes(plan.actions, refresh.pair_responses(responses_df))
    )
    # Concatenate the raw response bodies to preserve unknown keys and explicit nulls.
    document = F.format_string(_DOCUMENT_TEMPLATE, "component_body", "history_body")
    should_write = F.expr("action != 'skip' AND paired_at IS NOT NULL")
    targets_df = fetched_df.withColumns(
        {"file_name": F.col("target_file"), "body": F.when(should_write, document)}
    )
    targets_df = first_per_key(targets_df, _DETAIL_KEY, F.isnull("body"), "stem")
    superseded_df = fetched_df.selectExpr(
        "folder", "superseded_file AS file_name", "true AS is_gone"
    )
    outcome = F.expr(
        "CASE WHEN body IS NOT NULL THEN 'written' WHEN is_gone THEN 'removed' END"
    )
    outcomes_df = targets_df.join(
        superseded_df.dropna().distinct(), _DETAIL_KEY, "full"
    )
    outcomes_df = outcomes_df.withColumn("outcome", outcome).drop(
        "component_body", "history_body"
    )
    outcomes_df = materialize(outcomes_df)

    edits_df = outcomes_df.filter("outcome IS NOT NULL").selectExpr(
        "folder",
        f"concat('{DETAIL_FOLDER}/', file_name) AS path",
        "body",
        "outcome = 'removed' AS is_removal",
        "paired_at AS saved_at",
    )
    draft = Release.draft(responses_df.sparkSession, output)
    run_concurrently(
        responses_df.sparkSession,
        partial(write_edits, draft, plan.saves, edits_df),
        partial(draft.write, DEFERRED, plan.held_back),
        partial(
            draft.write,
            COUNTERS,
            fetched_df.groupBy("folder").agg(*refresh.refresh_counters()),
        ),
        partial(
            draft.write, OUTCOMES, outcomes_df.select(*_DETAIL_KEY, "action", "outcome")
        ),
    )
    if as_folders:
        write_folders(
            saved.get_current_files(with_edits(plan.saves, draft)), draft.path(FOLDERS)
        )
    draft.publish()
    return draft


def describe_details(saves_df: DataFrame, release: Release) -> DataFrame:
    """Return the sync outcome and a content summary for each existing or expected detail file."""
    details_df = saved.get_current_files(with_edits(saves_df, release)).filter(
        "file_name IS NOT NULL"
    )
    installations = F.coalesce("members", elements_at("document", "$.installations"))
    entry_count = F.coalesce(F.array_size(installations), F.lit(0))
    parsed_cols = F.inline(F.array(parse_detail_record("body"))).alias(
        "document", "members"
    )
    contents_df = details_df.select(*_DETAIL_KEY, parsed_cols).select(
        *_DETAIL_KEY,
        F.lit("kept").alias("otherwise"),
        string_at("document", "$.component.name").alias("component_name"),
        number_at("document", "$.component.usage.distance").alias("distance"),
        F.when(F.isnotnull("document"), entry_count)
        .cast("bigint")
        .alias("installation_count"),
    )
    return (
        release.read(OUTCOMES)
        .join(contents_df, _DETAIL_KEY, "full")
        .withColumn("outcome", F.coalesce("outcome", "otherwise", F.lit("missing")))
        .drop("otherwise")
    )


def sync_json_folders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the saved folders from the logged responses and return each detail file's outcome."""
    read_input = partial(read_table, spark, data_dir)
    plan = plan_folders(read_input("account_files"), read_input("feed_requests"))
    return describe_details(
        plan.saves, sync_folders(plan, read_input("detail_responses"), output)
    )

"""Repair corrupt download folders so they can be converted again.

A single corrupt file excludes its entire folder from conversion. A repair restores the file's latest
valid version or, if there is none, quarantines the file so that the next update refetches it.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.functions.documents import is_array, is_json, is_object
from partlife.operators.keyed import with_column_once, first_per_key, union_all
from partlife.session import run_concurrently
from partlife.sources import saves as saved
from partlife.sources.saves import FILE_KEY
from partlife.sources.tables import read_table
from partlife.storage.folder_edits import write_edits
from partlife.storage.releases import Release
from partlife.storage.scratch import materialize

REPAIRS = "repairs"
QUARANTINE = "quarantine"
TO_FETCH = "to_fetch"


def repair_folders(
    saves_df: DataFrame, output: str | None, earlier_saves_df: DataFrame | None = None
) -> Release:
    """Publish the edits that make every folder valid; `with_edits` returns the repaired folders.

    Folders on disk hold one version of each file, so `earlier_saves_df` can supply more, e.g. from
    an archive. The release also contains one `repairs` row per corrupt file or missing list, the
    corrupt contents in `quarantine`, and the files to refetch in `to_fetch`. Valid and unrecognized
    files are left unchanged. The repair is idempotent: rerunning it on the result produces no edits.
    """
    spark = saves_df.sparkSession
    draft = Release.draft(saves_df.sparkSession, output)

    def quarantine_corrupt_files() -> None:
        corrupt_df = _validate_files(saved.get_current_files(saves_df)).filter(
            "fault IS NOT NULL"
        )
        draft.write(
            QUARANTINE, corrupt_df.select(*FILE_KEY, "fault", *saved.SAVE_ORDER, "body")
        )

    missing_df, _ = run_concurrently(
        spark,
        lambda: materialize(saved.find_missing_lists(saves_df)),
        quarantine_corrupt_files,
    )
    errors_df = missing_df.withColumn("fault", F.lit("missing"))
    errors_df = errors_df.unionByName(draft.read(QUARANTINE).select(*errors_df.columns))

    history_df = (
        saves_df
        if earlier_saves_df is None
        else union_all([saves_df, earlier_saves_df])
    )
    candidates_df = saved.with_file_roles(
        saved.filter_saves_by_keys(history_df, errors_df, FILE_KEY)
    )
    valid_df = _validate_files(candidates_df).filter("fault IS NULL").drop("fault")
    latest_valid_df = first_per_key(valid_df, FILE_KEY, *map(F.desc, saved.SAVE_ORDER))
    repairs_df = errors_df.join(latest_valid_df, list(FILE_KEY), "left").selectExpr(
        *errors_df.columns,
        "IF(body IS NULL, 'refetch', 'restored') AS action",
        "file_id AS restored_from",
        "bigint(IF(feed IS NULL, NULL, json_array_length(body))) AS records",
        "saved_at",
        "body",
    )
    repairs_df = materialize(repairs_df)
    run_concurrently(
        spark,
        partial(
            write_edits,
            draft,
            saves_df,
            repairs_df.withColumn("is_removal", F.isnull("body")),
        ),
        partial(draft.write, REPAIRS, repairs_df.drop("saved_at", "body")),
        partial(
            draft.write,
            TO_FETCH,
            repairs_df.filter("action = 'refetch'").select(*FILE_KEY),
        ),
    )
    draft.publish()
    return draft


def repair_download_folders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair the saved folders and return the action taken for each corrupt file or missing list.

    Restored files report their source version in `restored_from` and, for lists, a `records` count.
    """
    return repair_folders(read_table(spark, data_dir, "account_files"), output).read(
        REPAIRS
    )


def _validate_files(files_df: DataFrame) -> DataFrame:
    """Return the list and detail files with a `fault` column that is null for valid files."""
    return with_column_once(
        files_df.filter("coalesce(feed, file_name) IS NOT NULL"),
        "fault",
        _file_error_type(),
    )


def _file_error_type() -> Column:
    is_valid = F.when(F.isnotnull("feed"), is_array("body")).otherwise(
        is_object("body")
    )
    error_type = (
        F.when(F.coalesce("body", F.lit("")) == "", "empty")
        .when(is_json("body"), "wrong_kind")
        .otherwise("malformed")
    )
    return F.when(~is_valid, error_type)

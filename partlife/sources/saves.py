"""Read account download folders as one row per file save, using the `account_files` schema.

The optional `is_removal` column marks a save as a tombstone for a deleted file.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.functions import with_value
from partlife.functions.documents import value_at
from partlife.functions.names import null_if_empty
from partlife.operators.keyed import (
    with_column_once,
    first_per_key,
    keep_last_per_key,
    lookup,
    sparse_lookup,
)
from partlife.service import BIKES, COMPONENT_FEEDS
from partlife.session import allow_duplicate_json_keys
from partlife.sources import records
from partlife.sources.backups import filter_by_feeds
from partlife.sources.folders import DETAIL_FOLDER, EXPLICIT_NULL_FIELDS, LIST_FILES
from partlife.sources.listing import read_file_text, list_files
from partlife.sources.tables import Snapshot
from partlife.storage.location import Location

log = logging.getLogger(__name__)

FILE_KEY = ("folder", "path")
SAVE_COLUMNS = ("file_id", "folder", "run_id", "path", "saved_at", "body")
SAVE_ORDER = ("saved_at", "file_id")

# Column holding the root location of file-backed saves; null for other saves.
_ROOT = "root"


def read_saves(
    spark: SparkSession, root: str, runs: DataFrame | None = None
) -> DataFrame:
    """Read every file in the subfolders of `root` as a single save, regardless of name.

    `file_id` is a hash of name, size and modification time, so change detection opens no files.
    Files do not record which sync run wrote them; `runs` can supply a `run_id` for each `folder`.
    """
    location = Location(spark, root)
    if not location.exists():
        raise FileNotFoundError(f"There is no folder {root}")
    allow_duplicate_json_keys(spark)
    files = list_files(spark, root).selectExpr(
        "*",
        "xxhash64(name, size, modified_ns) AS file_id",
        "substring_index(name, '/', 1) AS folder",
        "substring(name, instr(name, '/') + 1) AS path",
    )
    if runs is None:
        files = files.withColumn("run_id", F.lit(None).cast("bigint"))
    else:
        latest_runs = runs.groupBy("folder").agg(F.max("run_id").alias("run_id"))
        files = lookup(files, latest_runs, ["folder"])
    files = files.filter("contains(name, '/')").withColumn(
        _ROOT, F.lit(location.address())
    )
    return _with_file_body(files).select(*SAVE_COLUMNS, _ROOT)


def filter_saves_by_keys(
    saves: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join `saves` with `keys_df`. For file-backed saves, only matching files are opened."""
    matched = sparse_lookup(saves, keys_df, keys, "semi")
    if _ROOT not in saves.columns:
        return matched
    # Redefine `body` after the join, otherwise Spark would read the files before filtering them.
    file_backed = _with_file_body(matched.filter(F.isnotnull(_ROOT)))
    return file_backed.unionByName(matched.filter(F.isnull(_ROOT)))


def _with_file_body(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "body", read_file_text(F.col(_ROOT), F.concat_ws("/", *FILE_KEY))
    )


def is_removal(saves: DataFrame) -> Column:
    """Return whether a save is a tombstone for a deleted file. Never null."""
    return (
        F.expr("is_removal IS TRUE") if "is_removal" in saves.columns else F.lit(False)
    )


def with_file_roles(files: DataFrame) -> DataFrame:
    """Add `feed` for list files and `file_name` for detail files. Both are null for other files."""
    feeds = F.map_from_arrays(F.lit(list(LIST_FILES.values())), F.lit(list(LIST_FILES)))
    file_name = F.regexp_extract("path", rf"\A{DETAIL_FOLDER}/([^/]*\.json)\z", 1)
    return files.withColumns(
        {"feed": feeds[F.col("path")], "file_name": null_if_empty(file_name)}
    )


def get_latest_saves(saves: DataFrame) -> DataFrame:
    """Return the latest save of each file, with `is_removal` and without `body`."""
    metadata = saves.drop("body").withColumn("is_removal", is_removal(saves))
    return first_per_key(metadata, FILE_KEY, *map(F.desc, SAVE_ORDER))


def get_current_files(saves: DataFrame) -> DataFrame:
    """Return the latest save of each non-deleted file, with the `with_file_roles` columns.

    Avoids shuffling file bodies where possible.
    """
    return with_file_roles(
        keep_last_per_key(saves, FILE_KEY, *SAVE_ORDER).filter(~is_removal(saves))
    )


def parse_folder_files(files: DataFrame) -> DataFrame:
    """Parse each list and detail file from `get_current_files` into typed columns in one pass.

    A list file yields one row per element with `pos` and either `bike` or `component`, or one
    placeholder row if it has no elements. A detail file yields one row with `component` and
    `installations`. `is_sound` indicates whether the file is well-formed, regardless of its size.
    """
    is_list = F.isnotnull("feed")
    is_bike = F.col("feed").eqNullSafe(BIKES)
    detail_array = with_value(
        records.parse_detail_record("body"),
        lambda doc: F.when(doc.isNotNull(), F.array(doc)),
    )
    parsed = with_column_once(
        files.filter(is_list | F.isnotnull("file_name")),
        "values",
        F.when(is_list, records.parse_list_records("body")).otherwise(detail_array),
    )
    metadata_columns = [*FILE_KEY, "feed", "file_name", "is_sound"]
    entity_record = F.when(is_list, F.col("record")).otherwise(
        value_at("record", "$.component")
    )
    # Compute `is_sound` before exploding, otherwise the full array is copied to every output row.
    elements = (
        parsed.withColumn("is_sound", F.isnotnull("values"))
        .select(*metadata_columns, F.posexplode_outer("values"))
        .select(*metadata_columns, "pos", "col.*")
        .withColumn("own", entity_record)
    )
    return elements.select(
        *metadata_columns,
        "pos",
        F.when(is_bike, records.parse_bike_record("own", "members")).alias("bike"),
        F.when(~is_bike, records.parse_component_record("own")).alias("component"),
        F.when(~is_list, records.parse_raw_history("record", "members")).alias(
            "installations"
        ),
    )


def unsound_files(parsed: DataFrame) -> DataFrame:
    """Return (`folder`, `path`) for each file that is not the expected JSON array or object."""
    return parsed.filter("NOT is_sound").select(*FILE_KEY)


def get_valid_folder_records(parsed: DataFrame) -> DataFrame:
    """Return the list elements and detail documents from folders with no malformed files.

    `parsed` should be the materialized output of `parse_folder_files`.
    """
    invalid_folders = unsound_files(parsed).select("folder").distinct()
    return lookup(
        parsed.filter("pos IS NOT NULL"), invalid_folders, ["folder"], "anti"
    ).drop("is_sound")


def build_snapshot_from_records(valid_records: DataFrame) -> Snapshot:
    """Build a `Snapshot` from the output of `get_valid_folder_records`."""
    list_pos = "struct(folder, pos) AS list_pos"
    return Snapshot(
        filter_by_feeds(valid_records, [BIKES]).selectExpr(list_pos, "bike.*"),
        filter_by_feeds(valid_records, COMPONENT_FEEDS).selectExpr(
            list_pos, "feed", "component.*"
        ),
        valid_records.filter("file_name IS NOT NULL").selectExpr(
            "struct(folder, file_name) AS file_name",
            "coalesce(component.user_id, folder) AS user_id",
            "component",
            "installations",
        ),
        EXPLICIT_NULL_FIELDS,
    )


def find_missing_lists(saves: DataFrame) -> DataFrame:
    """Return (`folder`, `path`) for each of the four list files that is missing from a folder."""

    def name_if_missing(name: str) -> Column:
        sort_key = F.when(F.col("path") == name, F.struct(*SAVE_ORDER))
        return F.when(
            F.coalesce(F.max_by(is_removal(saves), sort_key), F.lit(True)), name
        )

    missing = F.array_compact(
        F.array(*map(name_if_missing, LIST_FILES.values()))
    ).alias("names")
    return (
        saves.groupBy("folder")
        .agg(missing)
        .select("folder", F.explode("names").alias("path"))
    )


def warn_of_missing_lists(saves: DataFrame) -> None:
    """Log a warning per missing list file, with the affected folder count and an example folder."""
    summary = (
        find_missing_lists(saves).groupBy("path").agg(F.count("*"), F.min("folder"))
    )
    for row in summary.collect():
        log.warning(
            "%s is missing in %d folders, such as %s, and counts as empty", *row
        )

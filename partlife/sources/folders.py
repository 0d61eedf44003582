"""Readers for folders of JSON files written by a sync run or packed by this library."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.functions.documents import value_at
from partlife.operators.keyed import union_all
from partlife.service import BIKES, INSTALLED, NOT_INSTALLED, RETIRED
from partlife.session import allow_duplicate_json_keys, run_concurrently, empty_table
from partlife.sources.backups import build_snapshot_from_elements
from partlife.sources.listing import read_matching_files
from partlife.sources.records import (
    parse_component_record,
    parse_detail_record,
    parse_raw_history,
    parse_list_records,
)
from partlife.sources.schemas import TABLE_SCHEMAS
from partlife.sources.tables import Snapshot
from partlife.storage.location import Location
from partlife.storage.scratch import materialize

log = logging.getLogger(__name__)

# Account folder layout written by a sync run: one JSON array per feed, and a subfolder with one
# JSON document per component.
LIST_FILES = {
    BIKES: "bikes.json",
    INSTALLED: "components-installed.json",
    RETIRED: "components-retired.json",
    NOT_INSTALLED: "components-notinstalled.json",
}
DETAIL_FOLDER = "component_details"

# In these files, defaults apply only to missing keys, so these fields keep explicit nulls.
EXPLICIT_NULL_FIELDS = ("notes", "is_default")


def _fail_if_malformed(parsed: Column) -> Column:
    return F.coalesce(
        parsed, F.raise_error(F.concat(F.lit("Malformed JSON in "), "path"))
    )


def read_list_file(spark: SparkSession, path: str) -> DataFrame:
    """Read each matching JSON array file into one row per element, regardless of file size.

    Each row has `list_pos`, plus `record` and `members` from `parse_list_records`. A missing
    file logs a warning and returns no rows; an empty or malformed file fails the read.
    """
    allow_duplicate_json_keys(spark)
    files = read_matching_files(spark, path)
    if files.isEmpty():
        log.warning("%s is missing and counts as empty", path)
    elements = files.select(
        "path", F.posexplode(_fail_if_malformed(parse_list_records("body")))
    )
    return elements.selectExpr("struct(path, pos) AS list_pos", "col.*")


def read_detail_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the top-level `.json` files in each matching folder as `component_details` rows.

    Tag lists remain JSON strings. A missing folder returns no rows; a malformed document fails
    the read.
    """
    allow_duplicate_json_keys(spark)
    files = read_matching_files(spark, f"{folder}/*.json")
    return (
        files.select(
            "name",
            "saved_at",
            F.inline(F.array(_fail_if_malformed(parse_detail_record("body")))),
        )
        .withColumn("own", value_at("record", "$.component"))
        .withColumn("component", parse_component_record("own"))
        .withColumn("installations", parse_raw_history("record", "members"))
        .withColumn("file_name", F.substring_index("name", "/", -1))
        .select(
            "file_name", "component.user_id", "saved_at", "component", "installations"
        )
    )


def read_packed_details(spark: SparkSession, folder: str) -> DataFrame:
    """Read detail documents and their file names from packed JSON Lines files.

    Prefer this to `read_detail_files` at scale: billions of small files are slow to list and open.
    """
    location = Location(spark, folder)
    schema = TABLE_SCHEMAS["component_details"]
    if not location.matches_anything():
        return empty_table(spark, schema)
    # Recursive lookup disables partition discovery, which would read a subfolder named like `a=b`
    # instead of the top-level files. The path depth filter prunes the listing before any read.
    options = {
        "mode": "FAILFAST",
        "pathGlobFilter": "*.json",
        "recursiveFileLookup": True,
    }
    depth = F.regexp_count("_metadata.file_path", F.lit("[^/]+"))
    files = spark.read.json(str(location), schema, **options)
    return files.filter(
        depth == len([part for part in str(location).split("/") if part]) + 1
    )


def read_snapshot_folder(spark: SparkSession, folder: str) -> Snapshot:
    """Read a `Snapshot` from an account's JSON folder, or from a glob such as `accounts/*`."""

    def read_list(feed: str) -> DataFrame:
        return read_list_file(spark, f"{folder}/{LIST_FILES[feed]}").withColumn(
            "feed", F.lit(feed)
        )

    details, *lists = run_concurrently(
        spark,
        lambda: materialize(read_detail_files(spark, f"{folder}/{DETAIL_FOLDER}")),
        *(partial(read_list, feed) for feed in LIST_FILES),
    )
    return build_snapshot_from_elements(union_all(lists), details, EXPLICIT_NULL_FIELDS)

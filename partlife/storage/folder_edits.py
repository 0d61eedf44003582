"""Edits to download folders, stored separately as additional saves.

Jobs that refresh or repair folders never modify them in place. They publish only the files they
write and tombstones for those they remove, and `with_edits` overlays these on the folders. An edit
is timestamped just after the file it replaces, so a later download takes precedence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.operators.keyed import union_all
from partlife.sources.saves import FILE_KEY, get_latest_saves
from partlife.storage.releases import Release

EDITS = "edits"


def with_edits(saves: DataFrame, release: Release | None) -> DataFrame:
    """Union `saves` with the edits of all runs up to `release`, for any job that takes saves.

    This is idempotent: reapplying the edits of the same output has no effect.
    """
    edit_tables = _list_edit_tables(release)
    if not edit_tables:
        return saves
    release_root = F.lit(str(release.root))
    if "edited_in" in saves.columns:
        saves = saves.filter(~F.col("edited_in").eqNullSafe(release_root))
    reader = saves.sparkSession.read.schema(release.schema(edit_tables[0]))
    edits = reader.parquet(*map(release.path, edit_tables))
    return union_all([saves, edits.withColumn("edited_in", release_root)])


def read_release_edits(release: Release) -> DataFrame:
    """Read only the edits made by the run that produced `release`."""
    return release.read(f"{EDITS}-{release.number}")


def write_edits(draft: Release, saves: DataFrame, wanted: DataFrame) -> None:
    """Write the `wanted` edits (`folder`, `path`, `body`, `is_removal`, `saved_at`) to a draft.

    An edit is skipped if the file's latest save came from an identical edit, or if it removes a
    file that does not exist.
    """
    previous = Release.find(saves.sparkSession, str(draft.root))
    draft.tables.update(
        {name: previous.tables[name] for name in _list_edit_tables(previous)}
    )
    latest_saves = get_latest_saves(with_edits(saves, previous)).selectExpr(
        *FILE_KEY,
        "file_id AS last_id",
        "saved_at AS last_at",
        "NOT is_removal AS does_exist",
    )
    edits = (
        wanted.join(latest_saves, list(FILE_KEY), "left")
        .filter("does_exist OR NOT is_removal")
        .filter(~F.col("last_id").eqNullSafe(_edit_id("last_at")))
        .withColumn(
            "saved_at", F.expr("greatest(saved_at, last_at + INTERVAL 1 MICROSECOND)")
        )
        .select(
            _edit_id("saved_at").alias("file_id"),
            *FILE_KEY,
            "saved_at",
            "body",
            "is_removal",
        )
    )
    draft.write(f"{EDITS}-{draft.number}", edits)


def _edit_id(timestamp_col: str) -> Column:
    return F.xxhash64(*FILE_KEY, "body", "is_removal", timestamp_col)


def _list_edit_tables(release: Release | None) -> list[str]:
    table_names = release.tables if release else ()
    return [
        name
        for name in table_names
        if name.startswith(f"{EDITS}-") and release.row_count(name)
    ]

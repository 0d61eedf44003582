"""Incremental backups of download folders, from which any earlier state can be restored.

Each state is one release, which stores only the files added or changed since the previous state,
plus tombstones for removed files. States are numbered from 1. The archive is append-only, so an
interrupted run leaves all earlier states intact.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.jobs.folder_sync import plan_folders, sync_folders
from partlife.jobs.folders import LAST_FULL_CONVERSION
from partlife.operators.keyed import first_per_key, keep_last_per_key, union_all
from partlife.operators.sieve import prefilter_by_keys
from partlife.session import use_zstd_compression, run_concurrently, empty_table
from partlife.sources.saves import (
    FILE_KEY,
    SAVE_COLUMNS,
    get_current_files,
    filter_saves_by_keys,
)
from partlife.sources.schemas import TABLE_SCHEMAS
from partlife.sources.tables import read_table
from partlife.storage.folder_edits import read_release_edits
from partlife.storage.releases import Release
from partlife.storage.scratch import materialize, new_scratch_path

_SCHEMA = (
    f"{TABLE_SCHEMAS['account_files']}, sha256 STRING, change STRING, state_no INT"
)


class FolderArchive:
    """Incremental archive under `root` for saves from the `account_files` table or from folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def last_state(self) -> int:
        """Return the latest state number, or 0 if the archive is empty."""
        release = Release.find(self.spark, self.root)
        return release.number if release else 0

    def add_state(self, saves: DataFrame) -> int:
        """Archive the current files in `saves` as the next state and return its number.

        All files are included, regardless of name or content. Files are compared by SHA-256, so a
        file that was re-saved with identical content is not stored again.
        """
        files = get_current_files(saves)
        if not self.last_state():
            new_file_exprs = "false AS is_removal", "string(NULL) AS archived"
            return self._publish(files.selectExpr(*SAVE_COLUMNS, *new_file_exprs))
        digests = files.select(*FILE_KEY, _sha256().alias("sha256"))
        joined_digests = digests.join(self._digests(), list(FILE_KEY), "full")
        changed_digests = materialize(joined_digests.filter("NOT sha256 <=> archived"))
        upserts = filter_saves_by_keys(files, changed_digests, FILE_KEY).select(
            *SAVE_COLUMNS
        )
        changes = changed_digests.join(upserts, list(FILE_KEY), "left")
        return self._publish(changes.withColumn("is_removal", F.isnull("sha256")))

    def add_edits(self, edits: DataFrame) -> int:
        """Archive one run's edits on top of the latest state, without reading any other file."""
        changes = edits.join(self._digests(), list(FILE_KEY), "left")
        return self._publish(changes.filter("archived IS NOT NULL OR NOT is_removal"))

    def changes(self, max_state: int | None = None) -> DataFrame:
        """Return the change log: archived saves with their `sha256`, `change` and `state_no`.

        This is the full version history of each file, which a repair can use as earlier saves.
        """
        latest_state = self.last_state()
        if max_state is not None and not 0 <= max_state <= latest_state:
            raise ValueError(f"The archive under {self.root} has no state {max_state}")
        if not latest_state or max_state == 0:
            return empty_table(self.spark, _SCHEMA)
        release = Release.current(self.spark, self.root, max_state)
        return self.spark.read.schema(_SCHEMA).parquet(
            *map(release.path, release.tables)
        )

    def restore(self, state: int | None = None, folder: str | None = None) -> DataFrame:
        """Return a state's files byte for byte, optionally filtered to one folder.

        Defaults to the latest state. The rows are saves, which any folder job accepts and
        `write_folders` can write out as folders.
        """
        versions = self.changes(state)
        if folder is not None:
            versions = versions.filter(F.col("folder") == folder)
        latest_versions = keep_last_per_key(versions, FILE_KEY, "state_no")
        return latest_versions.filter("change != 'removed'").select(*SAVE_COLUMNS)

    def _digests(self) -> DataFrame:
        """Return the digest of each file in the latest state, as the `archived` column."""
        versions = self.changes().selectExpr(
            *FILE_KEY, "state_no", "sha256 AS archived"
        )
        latest_versions = first_per_key(versions, FILE_KEY, F.desc("state_no"))
        return latest_versions.filter("archived IS NOT NULL").drop("state_no")

    def _publish(self, changes: DataFrame) -> int:
        previous = Release.find(self.spark, self.root)
        draft = Release.draft(self.spark, self.root)
        draft.tables = dict(previous.tables) if previous else {}
        change_type = F.when(F.col("is_removal"), "removed").when(
            F.isnull("archived"), "added"
        )
        change_log = changes.withColumns(
            {
                "sha256": F.when(~F.col("is_removal"), _sha256()),
                "change": change_type.otherwise("changed"),
                "state_no": F.lit(draft.number),
            }
        )
        schema_template = empty_table(self.spark, _SCHEMA)
        rows = union_all([schema_template, change_log]).select(*schema_template.columns)
        # Sort so that Parquet statistics can skip most data when restoring a single folder.
        with use_zstd_compression(self.spark):
            draft.write(f"state-{draft.number}", rows.sortWithinPartitions(*FILE_KEY))
        draft.publish()
        return draft.number


def describe_state(archive: FolderArchive, state: int) -> DataFrame:
    """List the files changed in a state, with the old and new digests of their restored content."""
    changes = archive.changes(state).filter(F.col("state_no") == state)

    def get_restored_digests(state_no: int, alias: str) -> DataFrame:
        files = prefilter_by_keys(archive.restore(state_no), changes, FILE_KEY)
        return files.select(*FILE_KEY, _sha256().alias(alias))

    return (
        changes.join(
            get_restored_digests(state - 1, "old_sha256"), list(FILE_KEY), "left"
        )
        .join(get_restored_digests(state, "new_sha256"), list(FILE_KEY), "left")
        .select("state_no", *FILE_KEY, "change", "old_sha256", "new_sha256")
    )


def archive_download_folders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive three folder states: as of the last full conversion, current, and after a sync.

    Returns the changes in each state. The new digest is null for documents written by the sync,
    because only their content is specified, not their formatting.
    """
    read = partial(read_table, spark, data_dir)
    saves = read("account_files")
    archive = FolderArchive(spark, output or new_scratch_path(spark, "archive"))

    def archive_saves() -> list[int]:
        baseline_saves = saves.filter(F.col("saved_at") < LAST_FULL_CONVERSION)
        return [archive.add_state(baseline_saves), archive.add_state(saves)]

    def run_sync() -> Release:
        plan = plan_folders(saves, read("feed_requests"))
        return sync_folders(plan, read("detail_responses"), None)

    with use_zstd_compression(spark):
        states, sync_release = run_concurrently(spark, archive_saves, run_sync)
    states.append(archive.add_edits(read_release_edits(sync_release)))
    state_reports = run_concurrently(
        spark, *(partial(describe_state, archive, state) for state in states)
    )
    new_digest = F.when(F.col("state_no") != states[-1], F.col("new_sha256"))
    return union_all(state_reports).withColumn("new_sha256", new_digest)


def _sha256() -> Column:
    return F.sha2(F.coalesce("body", F.lit("")), 256)

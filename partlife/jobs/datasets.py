"""Package a conversion as a portable, self-contained dataset that can be opened by path.

In addition to the tables and their schemas, the release stores the key constraints, the summary
view's SQL and a file inventory. All paths are relative, and no catalog is needed to open it.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.jobs.convert import stage_relations
from partlife.operators.keyed import lookup, union_all
from partlife.plans.normalize import get_source_column, drop_source_column
from partlife.plans.relations import RELATIONS
from partlife.plans.summary import SUMMARY, build_summary_sql
from partlife.plans.validation import FOREIGN_KEYS, PRIMARY_KEYS
from partlife.session import empty_table
from partlife.sources.tables import Snapshot, read_snapshot
from partlife.storage.folder_copies import copy_folder
from partlife.storage.location import Location
from partlife.storage.releases import Release
from partlife.storage.scratch import new_scratch_path

_INVENTORY = "inventory"
_MAX_REPORTED_FILES = 20


class IncompleteDataset(FileNotFoundError):
    """Raised when a dataset has missing or partially copied files."""


@dataclass(frozen=True)
class Dataset:
    """A dataset's `relations` and their metadata (`declared`), both keyed by relation name.

    Each metadata entry holds the `kind` (table or view), the `primary_key` if any, the
    `foreign_keys` as a mapping of column to referenced relation, and, for views, the `sql`.
    """

    relations: dict[str, DataFrame]
    declared: dict[str, dict]


def store_dataset(
    snapshot: Snapshot, location: str | None, strict: bool = False
) -> Release:
    """Convert a snapshot into a dataset that replaces the one at `location`."""
    draft = Release.draft(snapshot.spark, location)
    stage_relations(snapshot, draft, strict)
    metadata = {
        name: {
            "kind": "table",
            "primary_key": PRIMARY_KEYS.get(name),
            "foreign_keys": {},
        }
        for name in RELATIONS
    }
    for parent_table, foreign_keys in FOREIGN_KEYS.items():
        for name, column in (key.split(".") for key in foreign_keys):
            metadata[name]["foreign_keys"][column] = parent_table
    source_col = get_source_column(draft.read("component_usage"))
    metadata[SUMMARY] |= {"kind": "view", "sql": build_summary_sql(source_col)}
    draft.notes["relations"] = metadata
    draft.write(_INVENTORY, _list_data_files(draft))
    draft.publish()
    return draft


def open_dataset(spark: SparkSession, location: str) -> Dataset:
    """Open a dataset and register its relations as temp views. Nothing is written or converted.

    Raises `IncompleteDataset`, listing the affected files, if any are missing or the wrong size.
    """
    release = Release.find(spark, location)
    if release is None or _INVENTORY not in release.tables:
        raise IncompleteDataset(
            f"{location} lacks the manifest of a dataset in published/"
        )
    if missing_files := _find_missing_files(release):
        raise IncompleteDataset(
            f"{location} lacks all or part of {', '.join(missing_files)}"
        )

    metadata = release.notes["relations"]
    tables = {
        name: release.read(name)
        for name in metadata
        if metadata[name]["kind"] == "table"
    }

    def load_relation(name: str) -> DataFrame:
        if name in tables:
            return drop_source_column(tables[name])
        return spark.sql(metadata[name]["sql"], **tables)

    relations = {name: load_relation(name) for name in metadata}
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return Dataset(relations, metadata)


def describe_dataset(dataset: Dataset) -> DataFrame:
    """Report each relation's keys, row count and `orphan_rows` (rows violating a foreign key)."""

    def describe_relation(name: str, metadata: dict) -> DataFrame:
        foreign_keys = metadata["foreign_keys"]
        df = dataset.relations[name].select(
            *foreign_keys, F.lit(False).alias("is_orphan")
        )
        for column, parent in foreign_keys.items():
            join_key = F.col(dataset.declared[parent]["primary_key"]).alias(column)
            parent_df = dataset.relations[parent].select(
                join_key, F.lit(True).alias("is_known")
            )
            is_unmatched = F.isnotnull(column) & F.isnull("is_known")
            df = lookup(df, parent_df, [column])
            df = df.withColumn("is_orphan", F.col("is_orphan") | is_unmatched).drop(
                "is_known"
            )
        return df.agg(
            F.lit(name).alias("relation"),
            F.lit(metadata["kind"]).alias("kind"),
            F.lit(metadata["primary_key"]).cast("string").alias("primary_key"),
            F.lit(",".join(sorted(map(">".join, foreign_keys.items())))).alias(
                "foreign_keys"
            ),
            F.count("*").alias("row_count"),
            F.count_if("is_orphan").alias("orphan_rows"),
        )

    return union_all(describe_relation(*item) for item in dataset.declared.items())


def reopen_stored_relations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a dataset, copy it to a scratch path, and describe the copy in a new session."""
    source_root = store_dataset(read_snapshot(spark, data_dir), output).root
    copy_root = new_scratch_path(spark, "copy")
    copy_folder(spark, str(source_root), copy_root)
    return describe_dataset(open_dataset(spark.newSession(), copy_root))


def _list_data_files(release: Release) -> DataFrame:
    """List the root-relative path (`name`) and `size` of each table's current data files."""
    spark = release.root.spark
    table_dirs = [release.path(name) for name in release.tables if name != _INVENTORY]
    if not (
        table_dirs := [path for path in table_dirs if Location(spark, path).exists()]
    ):
        return empty_table(spark, "name STRING, size BIGINT")
    depth = table_dirs[0].removeprefix(str(release.root)).count("/")
    files_df = spark.read.load(table_dirs, "binaryFile", pathGlobFilter="*.parquet")
    return files_df.selectExpr(
        f"substring_index(path, '/', -{depth + 1}) AS name", "length AS size"
    )


def _find_missing_files(release: Release) -> list[str]:
    inventory_dir = Location(release.root.spark, release.path(_INVENTORY))
    if not inventory_dir.exists():
        return [str(inventory_dir)]
    reader = release.root.spark.read.schema(release.schema(_INVENTORY))
    expected_df = reader.option("ignoreCorruptFiles", True).parquet(str(inventory_dir))
    if expected_df.count() != release.row_count(_INVENTORY):
        return [str(inventory_dir)]
    missing_df = expected_df.join(_list_data_files(release), ["name", "size"], "anti")
    names = [
        row.name for row in missing_df.orderBy("name").take(_MAX_REPORTED_FILES + 1)
    ]
    return names[:_MAX_REPORTED_FILES] + ["others"] * (len(names) > _MAX_REPORTED_FILES)

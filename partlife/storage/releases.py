"""Atomic publishing of a set of outputs.

Parquet folders have no transactions, and overwriting one in place deletes the old data before the
new data is written. Instead, every run writes to a new folder and commits by adding one small
manifest that points readers to it:

    <root>/data/<random name>/<table>/...
    <root>/published/0000000001.json
    <root>/progress/<run key>/<table>.json      (resumable runs only)

An interrupted run leaves an orphaned folder that is never read. Nothing is ever deleted here, so
an open release stays readable. Each root supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partlife.session import empty_table
from partlife.storage.location import Location
from partlife.storage.pages import SMALL_PAGE_OPTIONS
from partlife.storage.scratch import new_scratch_path


def _get_latest_release_number(root: Location) -> int:
    name = (root / "published").last_name("*.json")
    return int(name.removesuffix(".json")) if name else 0


def _get_manifest_location(root: Location, number: int) -> Location:
    return root / f"published/{number:010d}.json"


@dataclass
class Release:
    """One version of the outputs under `root`. It is a draft until `publish` is called."""

    root: Location
    number: int
    folder: str
    tables: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    run_key: str | None = None

    @classmethod
    def draft(
        cls, spark: SparkSession, root: str | None, run_key: str | None = None
    ) -> Self:
        """Create an empty draft of the next release under `root`, or in a new scratch folder.

        A draft can reuse tables completed by earlier drafts with the same `run_key`.
        """
        location = Location(spark, root or new_scratch_path(spark, "output"))
        folder = f"data/{uuid.uuid4().hex}"
        return cls(
            location, _get_latest_release_number(location) + 1, folder, run_key=run_key
        )

    @classmethod
    def find(
        cls, spark: SparkSession, root: str, number: int | None = None
    ) -> Self | None:
        """Load release `number` or, by default, the latest release (None if there is none)."""
        location = Location(spark, root)
        number = number or _get_latest_release_number(location)
        if not number:
            return None
        return cls(
            location,
            number,
            **json.loads(_get_manifest_location(location, number).read_text()),
        )

    @classmethod
    def current(cls, spark: SparkSession, root: str, number: int | None = None) -> Self:
        """Like `find`, but raise `FileNotFoundError` if nothing has been published."""
        release = cls.find(spark, root, number)
        if release is None:
            raise FileNotFoundError(f"Nothing has been published under {root}")
        return release

    def path(self, name: str) -> str:
        """Return the folder of one output of this release, regardless of its file format."""
        folder = self.tables[name]["folder"] if name in self.tables else self.folder
        return f"{self.root}/{folder}/{name}"

    def write(
        self,
        name: str,
        rows: DataFrame,
        write_fn: Callable[[DataFrame, str], None] | None = None,
        measures: Sequence[Column] = (),
    ) -> None:
        """Write a Parquet table, optionally using `write_fn` for a custom layout.

        `measures` are named aggregates, stored in the manifest alongside the row count.
        """
        aggregates = F.count("*").alias("rows"), *measures
        if write_fn:
            write_fn(rows, self.path(name))
            written_df = self.root.spark.read.schema(rows.schema).parquet(
                self.path(name)
            )
            stats = written_df.agg(*aggregates).first().asDict()
        else:
            observation = Observation()
            rows.observe(observation, *aggregates).write.parquet(self.path(name))
            stats = observation.get
        self._record(name, rows.schema, stats)

    def write_parts(
        self,
        name: str,
        rows: DataFrame,
        partition_col: str,
        sort_cols: Sequence[str] = (),
        measures: Sequence[Column] = (),
    ) -> None:
        """Write a table partitioned by the integer `partition_col`, which must be its last column.

        Each task writes one file per partition value, so repartition by that column first.
        """
        observation = Observation()
        partitions = F.collect_set(partition_col).alias("parts")
        observed_df = rows.observe(
            observation, F.count("*").alias("rows"), partitions, *measures
        )
        writer = observed_df.sortWithinPartitions(
            partition_col, *sort_cols
        ).write.options(**SMALL_PAGE_OPTIONS)
        writer.partitionBy(partition_col).parquet(self.path(name))
        stats = observation.get
        self._record(name, rows.schema, stats | {"parts": sorted(stats["parts"])})

    def resume(self, name: str) -> bool:
        """Reuse a table completed by an earlier attempt at this run, and return whether it exists."""
        if self.run_key and self._progress(name).exists():
            self.tables[name] = json.loads(self._progress(name).read_text())
        return name in self.tables

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def part_column(self, name: str) -> str:
        return self.schema(name).names[-1]

    def read(self, name: str, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read a table, pruned to `partitions` if partitioned. Other folders are never listed."""
        spark, path = self.root.spark, self.path(name)
        reader = spark.read.schema(self.schema(name))
        if partitions is None or "parts" not in self.tables[name]:
            return reader.parquet(path)
        partition_col = self.part_column(name)
        selected = set(partitions).intersection(self.tables[name]["parts"])
        if not selected:
            return empty_table(spark, self.schema(name))
        return reader.option("basePath", path).parquet(
            *(f"{path}/{partition_col}={n}" for n in selected)
        )

    def row_count(self, name: str) -> int:
        return self.tables[name]["rows"]

    def publish(self) -> None:
        """Commit this release for readers. Fails if another run already published this number."""
        manifest = {"folder": self.folder, "tables": self.tables, "notes": self.notes}
        self._announce(manifest, _get_manifest_location(self.root, self.number))

    def _record(self, name: str, schema: StructType, stats: dict) -> None:
        self.tables[name] = {
            "folder": self.folder,
            "schema": schema.jsonValue(),
            **stats,
        }
        if self.run_key:
            self._announce(self.tables[name], self._progress(name))

    def _progress(self, name: str) -> Location:
        return self.root / f"progress/{self.run_key}/{name}.json"

    def _announce(self, content: dict, target: Location) -> None:
        """Write a JSON file atomically by renaming a temporary file."""
        temp_file = self.root / f"{self.folder}/{uuid.uuid4().hex}.json"
        temp_file.write_text(json.dumps(content))
        temp_file.rename(target)


def publish_table(rows: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Publish `rows` as a single-table release under `root` and return the stored table."""
    release = Release.draft(rows.sparkSession, root)
    release.write(name, rows)
    release.publish()
    return release.read(name)

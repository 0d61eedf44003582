"""Distributed file listing and reading, with one row per file.

Spark's built-in file sources hold the entire listing on the driver, and skip empty files and names
starting with a dot or underscore. This module uses Arrow file systems on the executors instead,
so object store credentials must be available in the executor environment.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from fnmatch import fnmatchcase
from functools import cache, partial
from itertools import batched, takewhile

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from partlife.operators.keyed import union_all
from partlife.session import get_shuffle_partitions
from partlife.storage.location import Location
from partlife.storage.scratch import materialize_with_metric
from partlife.storage.shipping import ship_library

# A null size marks a folder deferred to the next pass.
_ENTRY_SCHEMA = pa.schema(
    {"name": pa.string(), "size": pa.int64(), "modified_ns": pa.int64()}
)
_MAX_FOLDERS_PER_WALK = 64
_ENTRIES_PER_SPLIT = 2000
_BYTES_PER_BATCH = 2**23


def list_files(
    spark: SparkSession, root: str, levels: Sequence[str] | None = None
) -> DataFrame:
    """List files under `root` with their relative `name`, `size`, `modified_ns` and `saved_at`.

    `levels` holds one glob pattern per path segment; if omitted, all files are listed recursively.
    A missing root returns no rows. A single task fully traverses a small tree. For a wide tree, it
    defers the remaining folders to the next pass, which distributes them across tasks.
    """
    ship_library(spark)
    walk = partial(_walk, address=Location(spark, root).address(), levels=levels)
    folders = spark.range(1, numPartitions=1).selectExpr("'' AS name")
    num_pending = 1
    listings = []
    while num_pending:
        # Small splits keep reads parallel even when all files are in one large folder.
        entries, num_pending = materialize_with_metric(
            folders.mapInArrow(walk, from_arrow_schema(_ENTRY_SCHEMA)),
            F.count_if(F.isnull("size")),
            rows_per_file=_ENTRIES_PER_SPLIT,
        )
        listings.append(entries.where("size IS NOT NULL"))
        num_partitions = min(max(num_pending, 1), get_shuffle_partitions(spark))
        folders = (
            entries.where("size IS NULL")
            .select("name")
            .repartition(num_partitions, "name")
        )
    return union_all(listings).withColumn(
        "saved_at", F.expr("timestamp_micros(modified_ns DIV 1000)")
    )


def read_file_text(root_address: Column, name: Column) -> Column:
    """Read a file's contents as a string, or null if the file is empty.

    Files are opened lazily: only if the query needs their text, and after its filters are applied.
    """

    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        resolve_uri = cache(FileSystem.from_uri)
        for files in batches:
            bodies, buffered_bytes = [], 0
            for file in files.to_pylist():
                if buffered_bytes > _BYTES_PER_BATCH:
                    yield pa.array(bodies, pa.binary())
                    bodies, buffered_bytes = [], 0
                file_system, root_path = resolve_uri(file["root"])
                with file_system.open_input_stream(
                    f"{root_path}/{file['name']}", None
                ) as stream:
                    bodies.append(stream.read() or None)
                buffered_bytes += len(bodies[-1] or b"")
            yield pa.array(bodies, pa.binary())

    file = F.struct(root_address.alias("root"), name.alias("name"))
    return F.arrow_udf(read_contents, "binary")(file).cast("string")


def read_matching_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the files matching a glob pattern, with their `path` and `body`.

    `*`, `?` and `[...]` match within a single path segment.
    """
    *folders, _ = segments = str(Location(spark, pattern)).split("/")
    literal_prefix = list(
        takewhile(lambda segment: not re.search(r"[*?\[]", segment), folders)
    )
    root = "/".join(literal_prefix) + "/"
    body = read_file_text(F.lit(Location(spark, root).address()), F.col("name"))
    files = list_files(spark, root, segments[len(literal_prefix) :])
    return files.withColumns({"path": F.concat(F.lit(root), "name"), "body": body})


def _walk(
    batches: Iterable[pa.RecordBatch], address: str, levels: Sequence[str] | None
) -> Iterator[pa.RecordBatch]:
    file_system, root_path = FileSystem.from_uri(address)
    root_path = root_path.rstrip("/") + "/"

    def matches_glob(name: str, is_file: bool) -> bool:
        *parents, basename = name.split("/")
        return levels is None or (
            is_file == (len(parents) + 1 == len(levels))
            and fnmatchcase(basename, levels[len(parents)])
        )

    def iter_entries(folder: str) -> Iterator[tuple]:
        pending, num_discovered = deque([folder]), 1
        while pending and num_discovered <= _MAX_FOLDERS_PER_WALK:
            selector = FileSelector(root_path + pending.popleft(), allow_not_found=True)
            for entry in file_system.get_file_info(selector):
                name = entry.path.removeprefix(root_path)
                if entry.is_file and matches_glob(name, True):
                    yield name, entry.size, entry.mtime_ns
                elif entry.type == FileType.Directory and matches_glob(name, False):
                    pending.append(name)
                    num_discovered += 1
        yield from ((name, None, None) for name in pending)

    for batch in batches:
        entries = (
            entry
            for folder in batch["name"].to_pylist()
            for entry in iter_entries(folder)
        )
        for chunk in batched(entries, _ENTRIES_PER_SPLIT):
            yield pa.record_batch(list(zip(*chunk)), _ENTRY_SCHEMA)

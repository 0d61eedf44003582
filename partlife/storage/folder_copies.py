"""Distributed folder writes and copies, with each task writing directly to the target file system.

The target must not exist. A retried task rewrites the same bytes, so point readers at the target
only after the job completes.
"""

import shutil
from collections.abc import Callable, Iterable, Iterator
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from partlife.session import get_shuffle_partitions
from partlife.sources.listing import list_files
from partlife.storage.location import Location


def write_folders(files: DataFrame, target: str) -> None:
    """Write each row's `body` to `<target>/<folder>/<path>`."""
    contents = files.selectExpr(
        "concat(folder, '/', path) AS name", "binary(body) AS body"
    )
    _create_files(contents, target, lambda stream, body: stream.write(body or b""))


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy every file under `source` to `target`, regardless of its name or size."""
    file_system, source_root = FileSystem.from_uri(Location(spark, source).address())

    def copy_file(stream: pa.NativeFile, name: str) -> None:
        with file_system.open_input_stream(
            f"{source_root}/{name}", compression=None
        ) as source_stream:
            shutil.copyfileobj(source_stream, stream)

    source_files = list_files(spark, source).repartition(
        get_shuffle_partitions(spark), "name"
    )
    _create_files(
        source_files.selectExpr("name", "name AS original"), target, copy_file
    )


def _create_files(files: DataFrame, target: str, write_content: Callable) -> None:
    """Create a file per `name`, passing its stream and the other column to `write_content`."""
    location = Location(files.sparkSession, target)
    if location.exists():
        raise FileExistsError(f"{location} exists already")
    target_uri = location.address()

    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(target_uri)
        for batch in batches:
            for name, content in zip(*batch.to_pydict().values()):
                path = PurePosixPath(f"{root}/{name}")
                if ".." in path.parts:
                    raise ValueError(f"{name} would lie outside its folder")
                file_system.create_dir(str(path.parent))
                with file_system.open_output_stream(
                    str(path), compression=None
                ) as stream:
                    write_content(stream, content)
            yield batch.select(["name"])

    files.mapInArrow(write_batches, "name string").write.format("noop").mode(
        "append"
    ).save()

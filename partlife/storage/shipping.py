"""Distribution of this package to executors that do not have it installed."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from partlife.storage.location import Location
from partlife.storage.scratch import new_scratch_path

_PACKAGE = Path(__file__).parents[1]

_shipped_applications: set[str] = set()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package source and distribute it to the executors, once per application.

    Skipped if the package was loaded from an archive, since `--py-files` already distributed it.
    """
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_applications or not _PACKAGE.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(_PACKAGE.rglob("*.py")):
                archive.write(source, source.relative_to(_PACKAGE.parent))
        target = Location(spark, f"{new_scratch_path(spark, 'code')}.zip")
        target.write_bytes(zip_buffer.getvalue())
        sc.addPyFile(str(target))
        _shipped_applications.add(sc.applicationId)

"""CSV and JSON output that round-trips losslessly, written as one UTF-8 file per task."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FORMATS = ("csv", "json")

# CSV follows RFC 4180. Null is written as an empty field and the empty string as "".
_CSV = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"csv": _CSV, "json": {"ignoreNullFields": False}}


def write_text_files(rows: DataFrame, path: str, file_format: str) -> None:
    """Write `rows` to a new folder as CSV with headers or as JSON Lines."""
    rows.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(path)


def read_text_files(
    spark: SparkSession, path: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read the output of `write_text_files`, failing on any malformed record."""
    reader = spark.read.format(file_format).schema(schema).option("mode", "FAILFAST")
    if file_format == "csv":
        # Spark reads an empty field as the null marker and the marker as null. With the default
        # marker, which is empty, "" would become null too.
        reader = reader.options(**_CSV, multiLine=True, nullValue=uuid.uuid4().hex)
    return reader.load(path)

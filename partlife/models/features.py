"""Feature engineering helpers shared by several models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from partlife.functions import ColumnOrName


def assign_split(component_id: ColumnOrName, has_label: Column) -> Column:
    """Return `apply` if unlabelled, `test` if the id ends in 0, 1 or 2, and `train` otherwise.

    Ids are random, so the split is unbiased as well as deterministic across runs.
    """
    is_held_out = F.right(component_id, F.lit(1)).isin("0", "1", "2")
    return F.when(~has_label, "apply").when(is_held_out, "test").otherwise("train")


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lower-case runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def build_component_features() -> dict[str, Column]:
    """Build categorical features from `type` and `name`. Names usually start with the make."""
    return {"kind": F.array_join(words("type"), " "), "make": F.get(words("name"), 0)}


def log_bucket(value: Column, buckets_per_log_unit: int) -> Column:
    """Bucket a non-negative number on a log scale. Null and negative values map to `none`."""
    bucket = F.floor(F.log1p(F.when(value >= 0, value)) * buckets_per_log_unit)
    return F.coalesce(bucket.cast("string"), F.lit("none"))

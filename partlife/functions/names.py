"""Helpers for normalizing free text and for building and parsing detail file names."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from partlife.functions import ColumnOrName
from partlife.service import NAME_SEPARATOR, UNKNOWN_TYPE


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace the empty string, which the service sends for a missing id, with null."""
    return F.nullif(text, F.lit(""))


def normalize_label(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters and trim spaces; null if the result is empty."""
    return null_if_empty(F.translate(F.trim(text), ascii_uppercase, ascii_lowercase))


def normalize_product_name(name: ColumnOrName) -> Column:
    """Normalize a component name with `normalize_label`, also collapsing repeated spaces."""
    return normalize_label(F.regexp_replace(name, " {2,}", " "))


def rank_in(value: ColumnOrName, order: Sequence[str]) -> Column:
    """Return the 1-based position of a value in `order`, or 0 if it is not found."""
    return F.find_in_set(value, F.lit(",".join(order)))


def file_stem(component_id: ColumnOrName, component_type: ColumnOrName) -> Column:
    """Build a detail file's stem, replacing slashes and spaces in the type with hyphens."""
    safe_type = F.translate(F.coalesce(component_type, F.lit(UNKNOWN_TYPE)), "/ ", "--")
    return F.concat(component_id, F.lit(NAME_SEPARATOR), safe_type)


def file_component_id(file_name: ColumnOrName) -> Column:
    """Extract the component id prefix from a detail file name."""
    return F.substring_index(file_name, NAME_SEPARATOR, 1)

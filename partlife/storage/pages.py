"""Page skipping for Parquet files that are sorted by the filter column."""

from collections.abc import Collection
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Writer options for files used in key lookups. A page is the smallest unit a reader can skip.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 128}
MAX_IN_FILTER_VALUES = 500

# With a longer IN list, Parquet would compare only the list's min and max against each page.
_VALUES_PER_IN_LIST = 10


def is_among(column: str, values: Collection) -> Column:
    """Build a null-safe IN predicate that supports Parquet page skipping."""
    non_nulls = [value for value in values if value is not None]
    batch_size = (
        _VALUES_PER_IN_LIST
        if len(non_nulls) <= MAX_IN_FILTER_VALUES
        else len(non_nulls)
    )
    predicates = (
        F.col(column).isin(*batch) for batch in batched(non_nulls, batch_size)
    )
    return reduce(or_, predicates, F.isnull(column) if None in values else F.lit(False))

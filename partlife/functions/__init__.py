"""Column expressions for the service's timestamps, JSON and names. All run natively in the JVM."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def with_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, binding `value` via a one-element array so it is evaluated once."""
    return F.transform(F.array(value), func)[0]


def unique_column_name(name: str, existing_names: Iterable[str]) -> str:
    """Return an unused name for a helper column by appending underscores to `name` as needed."""
    existing_names = {column.lower() for column in existing_names}
    while name.lower() in existing_names:
        name += "_"
    return name

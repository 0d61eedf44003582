"""Tables with dynamic columns inferred from the keys of their JSON payloads."""

from collections import defaultdict
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.functions import ColumnOrName, unique_column_name
from partlife.functions.documents import entries_at, json_type, parse_object
from partlife.operators.keyed import with_column_once

EXTRA_COLUMN = "_extra"

_KEY_METADATA = "payload_key"
_COLUMN_TYPES = {
    frozenset({"whole"}): "bigint",
    frozenset({"number"}): "double",
    frozenset({"whole", "number"}): "double",
    frozenset({"string"}): "string",
    frozenset({"boolean"}): "boolean",
}


def extract_extra_entries(payload: ColumnOrName, known_keys: Collection[str]) -> Column:
    """Build the `EXTRA_COLUMN` map from the payload entries that are not in `known_keys`."""
    return F.map_filter(
        entries_at(payload), lambda key, _: ~key.isin(*known_keys)
    ).alias(EXTRA_COLUMN)


def get_value_kinds(rows: DataFrame) -> DataFrame:
    """Return the `key` and value type (`kind`) of every entry in `EXTRA_COLUMN`."""
    kind = F.when(F.schema_of_variant("value") == "BIGINT", "whole").otherwise(
        json_type("value")
    )
    entries = rows.select(F.explode_outer(EXTRA_COLUMN)).filter("key IS NOT NULL")
    return entries.select("key", kind.alias("kind"))


def widen(rows: DataFrame, kinds: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """Flatten `EXTRA_COLUMN`, if present, into one column per distinct key in `rows`.

    A key with values of one scalar type is cast to that type; any other key holds JSON text, so no
    value is lost. Each column is named after its key, unless the key is empty or collides with
    another name case-insensitively. Internal columns, which start with an underscore, are renamed
    if they collide with a key.

    Pass the distinct results of `get_value_kinds` as `kinds` if available. Otherwise `rows` is read
    twice, so it should be cheap to compute.
    """
    if EXTRA_COLUMN not in rows.columns:
        return rows
    kinds_by_key = defaultdict(set)
    for key, kind in (
        get_value_kinds(rows).distinct().collect() if kinds is None else kinds
    ):
        kinds_by_key[key].add(kind)
    names = _assign_column_names(
        sorted(kinds_by_key), [name for name in rows.columns if name[0] != "_"]
    )

    columns = [
        F.col(name).alias(unique_column_name(name, names.values()))
        for name in rows.drop(EXTRA_COLUMN).columns
    ]
    for key in sorted(kinds_by_key):
        value = _cast_value(
            F.try_element_at(EXTRA_COLUMN, F.lit(key)),
            frozenset(kinds_by_key[key] - {"null"}),
        )
        columns.append(value.alias(names[key], metadata={_KEY_METADATA: key}))
    return with_column_once(rows, EXTRA_COLUMN, F.col(EXTRA_COLUMN)).select(*columns)


def serialize_extra(rows: DataFrame) -> DataFrame:
    """Serialize `EXTRA_COLUMN` to JSON so that rows can be compared."""
    return rows.withColumn(EXTRA_COLUMN, F.to_json(EXTRA_COLUMN))


def deserialize_extra(rows: DataFrame) -> DataFrame:
    return rows.withColumn(EXTRA_COLUMN, entries_at(parse_object(EXTRA_COLUMN)))


def _assign_column_names(keys: list[str], fixed_columns: list[str]) -> dict[str, str]:
    """Map keys to unique column names. Generated names come last so they never displace a key."""
    names = {}
    used_names = {name.lower() for name in (*fixed_columns, "")}
    for allow_rename in (False, True):
        for key in keys:
            if key not in names and (allow_rename or key.lower() not in used_names):
                names[key] = (
                    unique_column_name(f"payload_{key}", used_names)
                    if allow_rename
                    else key
                )
                used_names.add(names[key].lower())
    return names


def _cast_value(value: Column, kinds: frozenset[str]) -> Column:
    if kinds in _COLUMN_TYPES:
        return value.try_cast(_COLUMN_TYPES[kinds])
    return F.nullif(F.to_json(value), F.lit("null"))


def get_fixed_columns(wide_df: DataFrame) -> list[str]:
    """Return the columns of a widened table that do not depend on its payload keys."""
    return [
        field.name for field in wide_df.schema if _KEY_METADATA not in field.metadata
    ]


def with_extra_keys_listed(wide_df: DataFrame) -> DataFrame:
    """Replace the dynamic columns with `extra_keys`, which lists the keys with non-null values."""
    fixed_columns, keys = [], []
    for index, field in enumerate(wide_df.schema):
        if _KEY_METADATA in field.metadata:
            keys.append(
                F.when(F.isnotnull(f"_{index}"), F.lit(field.metadata[_KEY_METADATA]))
            )
        else:
            fixed_columns.append(F.col(f"_{index}").alias(field.name))
    # Keys may contain dots or backticks, so reference the columns by position.
    projected = wide_df.toDF(
        *(f"_{index}" for index in range(len(wide_df.columns)))
    ).select(*fixed_columns, F.array(*keys).cast("array<string>").alias("extra_keys"))
    return projected.withColumn(
        "extra_keys", F.array_join(F.sort_array("extra_keys"), ",")
    )

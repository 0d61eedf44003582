"""Strict JSON parsing using Spark's variant type.

Schema-based JSON parsing cannot distinguish a missing key from an explicit null, or `{}` from an
object of nulls, and it coerces `12` to the string "12". A variant preserves these distinctions. The
`*_at` functions take a JSON path and return null for a missing key, JSON null or a type mismatch.

Spark limits a variant to 128 MiB, so arrays are parsed into one variant per element, and
well-formedness is checked without building any variants.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from partlife.functions import ColumnOrName, as_column, with_value

# Randomly generated to avoid collisions with input data.
_END_SENTINEL = secrets.token_hex(8)
_ARRAY_START = r"^\s*\["
_OBJECT_START = r"^\s*\{"
_FIRST_KEY_START = r'^\s*\{\s*"'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def _wrap_with_sentinel(
    text: ColumnOrName, start_pattern: str, sentinel: str = f'"{_END_SENTINEL}"'
) -> Column:
    # Spark's parser stops after the first value, so it would accept `[1] junk`. Wrap the text as
    # `[text, sentinel]`: it is exactly one value only if the sentinel parses as the second element.
    return F.when(
        as_column(text).rlike(start_pattern),
        F.concat(F.lit("["), text, F.lit(f",{sentinel}]")),
    )


def _is_sentinel(value: Column, path: str = "$") -> Column:
    return F.try_variant_get(value, path, "string") == _END_SENTINEL


def _is_single_json_value(text: ColumnOrName, start_pattern: str) -> Column:
    elements = F.from_json(
        _wrap_with_sentinel(text, start_pattern), "array<string>", _STRICT_JSON_OPTIONS
    )
    return F.get(elements, 1).eqNullSafe(_END_SENTINEL)


def is_json(text: ColumnOrName) -> Column:
    """Check whether a string of any size is a single well-formed JSON value. Never returns null."""
    return _is_single_json_value(text, "")


def is_array(text: ColumnOrName) -> Column:
    """Check whether a string of any size is a well-formed JSON array. Never returns null."""
    return _is_single_json_value(text, _ARRAY_START)


def is_object(text: ColumnOrName) -> Column:
    """Check whether a string of any size is a well-formed JSON object. Never returns null."""
    return _is_single_json_value(text, _OBJECT_START)


def parse_array(text: ColumnOrName, keys: Sequence[str] = ()) -> Column:
    """Parse a well-formed JSON array into the `elements_at` format; null for any other input.

    The array can be any size, but the result is null if an element exceeds the variant size limit.
    """
    envelope = _wrap_with_sentinel(text, _ARRAY_START, f'["{_END_SENTINEL}"]')
    elements = with_value(
        F.from_json(envelope, "array<array<variant>>", _STRICT_JSON_OPTIONS),
        lambda pair: F.when(_is_sentinel(F.get(F.get(pair, 1), 0)), pair[0]),
    )
    return project_keys(elements, keys) if keys else elements


def parse_object(text: ColumnOrName) -> Column:
    """Parse a well-formed JSON object into a variant; null for oversized or any other input."""
    return with_value(
        F.from_json(
            _wrap_with_sentinel(text, _OBJECT_START),
            "array<variant>",
            _STRICT_JSON_OPTIONS,
        ),
        lambda pair: F.when(_is_sentinel(F.get(pair, 1)), pair[0]),
    )


def parse_payload(text: ColumnOrName) -> Column:
    """Parse a small, non-empty JSON object into a variant; null for any other input."""
    return with_value(
        F.try_parse_json(_wrap_with_sentinel(text, _FIRST_KEY_START)),
        lambda pair: F.when(_is_sentinel(pair, "$[1]"), value_at(pair, "$[0]")),
    )


def parse_record(text: ColumnOrName, keys: Sequence[str], array_key: str) -> Column:
    """Parse like `parse_object`, but allow an array of any size under `array_key`.

    Returns a struct of `record` (a variant) and `members`, which is null unless the object exceeds
    the variant size limit. In that case `members` holds the array's elements, and `record` contains
    only the other fields listed in `keys`. The query fails if any of those parts is too large.
    """
    options = _STRICT_JSON_OPTIONS | {"mode": "FAILFAST"}
    projected_json = F.to_json(
        F.from_json(text, _variant_struct_schema(keys), options),
        {"ignoreNullFields": "true"},
    )
    elements = F.from_json(text, f"{array_key} array<variant>", options)[array_key]
    split_record = F.when(
        is_object(text), _record(parse_object(projected_json), elements)
    )
    return with_value(
        parse_object(text),
        lambda parsed: F.when(parsed.isNull(), split_record).otherwise(_record(parsed)),
    )


def parse_records(text: ColumnOrName, keys: Sequence[str], array_key: str) -> Column:
    """Parse a JSON array into `parse_record` structs, with the same support for large records."""
    fallback_records = F.transform(
        F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS),
        lambda element: parse_record(element, keys, array_key),
    )
    records = F.transform(parse_array(text), lambda element: _record(element))
    return F.coalesce(records, F.when(is_array(text), fallback_records))


def parse_records_with_all_keys(text: ColumnOrName, array_key: str) -> Column:
    """Parse like `parse_records`, but keep all keys of oversized records, with `array_key` as `[]`.

    If any part still exceeds the variant size limit, returns null instead of failing the query.
    """
    key_prefix = f'"{array_key}":'

    def parse_oversized(element: Column) -> Column:
        # Spark has re-serialized the element, so the extracted array is an exact substring of it.
        def split_record(array_json: Column) -> Column:
            stripped_record = parse_object(
                F.replace(
                    element,
                    F.concat(F.lit(key_prefix), array_json),
                    F.lit(f"{key_prefix}[]"),
                )
            )
            return with_value(
                parse_array(array_json),
                lambda items: _record(
                    F.when(items.isNotNull(), stripped_record), items
                ),
            )

        return with_value(
            F.from_json(element, f"{array_key} string", _STRICT_JSON_OPTIONS)[
                array_key
            ],
            split_record,
        )

    def parse_element(element: Column) -> Column:
        # At this point JSON null has become SQL null, and strings are unquoted.
        json_value = F.try_parse_json(F.coalesce(element, F.lit("null")))
        string_value = F.when(~is_json(element), element.try_cast("variant"))
        return with_value(
            F.coalesce(json_value, string_value),
            lambda parsed: F.when(parsed.isNull(), parse_oversized(element)).otherwise(
                _record(parsed)
            ),
        )

    fallback_records = with_value(
        F.transform(
            F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS), parse_element
        ),
        lambda parsed: F.when(
            F.forall(parsed, lambda item: item.record.isNotNull()), parsed
        ),
    )
    records = F.transform(parse_array(text), lambda element: _record(element))
    return F.coalesce(records, F.when(is_array(text), fallback_records))


def _record(record: Column, members: Column | None = None) -> Column:
    members = F.lit(None).cast("array<variant>") if members is None else members
    return F.struct(record.alias("record"), members.alias("members"))


def _variant_struct_schema(keys: Sequence[str]) -> str:
    return f"struct<{', '.join(f'`{key}` variant' for key in keys)}>"


def value_at(document: ColumnOrName, path: str) -> Column:
    """Extract the variant at `path`; null only if it is missing, as JSON null counts as a value."""
    return (
        as_column(document)
        if path == "$"
        else F.try_variant_get(document, path, "variant")
    )


def json_at(document: ColumnOrName, path: str = "$") -> Column:
    """Serialize the value at `path` as compact JSON: `null` for JSON null, SQL null if missing."""
    return F.to_json(value_at(document, path))


def string_at(document: ColumnOrName, path: str = "$") -> Column:
    """Extract the JSON string at `path`."""
    is_string = F.schema_of_variant(value_at(document, path)) == "STRING"
    return F.when(is_string, F.try_variant_get(document, path, "string"))


def number_at(document: ColumnOrName, path: str = "$") -> Column:
    """Extract the JSON number at `path` as a double."""
    # Serialized strings keep their quotes, so a string such as "12" does not cast to a number.
    return json_at(document, path).try_cast("double")


def whole_number_at(document: ColumnOrName, path: str = "$") -> Column:
    """Extract the JSON number at `path` if it has no fractional part and fits in a bigint."""
    number = number_at(document, path)
    return F.when(number == F.rint(number), F.try_variant_get(document, path, "bigint"))


def boolean_at(document: ColumnOrName, path: str = "$") -> Column:
    """Extract the JSON boolean at `path`."""
    text = json_at(document, path)
    return F.when(text == "true", True).when(text == "false", False)


def elements_at(
    document: ColumnOrName, path: str = "$", keys: Sequence[str] = ()
) -> Column:
    """Extract the JSON array at `path` as an array of variants.

    With `keys`, each element is a struct with one variant field per key, or null if it is not
    an object. This is much faster than looking up many keys individually.
    """
    return F.try_variant_get(
        document, path, f"array<{_variant_struct_schema(keys) if keys else 'variant'}>"
    )


def project_keys(elements: ColumnOrName, keys: Sequence[str]) -> Column:
    """Project each variant in an array to a struct of `keys`, as `elements_at` does."""
    return F.transform(
        elements,
        lambda element: F.try_variant_get(element, "$", _variant_struct_schema(keys)),
    )


def entries_at(document: ColumnOrName, path: str = "$") -> Column:
    """Extract the JSON object at `path` as a map from key to variant."""
    return F.try_variant_get(document, path, "map<string,variant>")


def default_if_absent(
    document: ColumnOrName, path: str, value: Column, default: Column
) -> Column:
    """Return `default` if the key is missing, otherwise `value`, preserving explicit nulls."""
    return F.when(value_at(document, path).isNull(), default).otherwise(value)


def json_type(value: ColumnOrName) -> Column:
    """Return a variant's JSON type: number, string, boolean, array, object or null."""
    spark_type = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    return (
        F.when(spark_type.isin("string", "boolean", "array", "object"), spark_type)
        .when(F.is_variant_null(value), "null")
        .when(as_column(value).isNotNull(), "number")
    )

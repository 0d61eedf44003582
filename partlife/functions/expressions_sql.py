"""DuckDB expression builders that implement the value parsing rules.

Modules named `*_sql` are reference implementations in plain SQL and are not designed to scale.
They specify the expected results exactly, and the tests compare the Spark jobs against them.
"""

from partlife.service import UNSET_TIME

UNSET_TIME_SQL = f"'{UNSET_TIME}'"


def parse_timestamp(text: str) -> str:
    """Parse an ISO 8601 string into a UTC timestamp; null if unset or invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)"
    return f"""CASE WHEN {text} <> {UNSET_TIME_SQL} AND regexp_full_match({text}, '{pattern}')
        THEN {to_utc(f"TRY_CAST({text} AS TIMESTAMPTZ)")} END"""


def to_utc(timestamp: str) -> str:
    """Convert a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def days(start: str, end: str) -> str:
    """Return the elapsed time in fractional days."""
    return f"((epoch_us({end}) - epoch_us({start})) / 86400e6)"


def try_parse_json(text: str) -> str:
    """Parse a string as JSON; null if it is malformed."""
    return f"(CASE WHEN json_valid({text}) THEN {text} END)::JSON"


def is_non_empty_object(text: str) -> str:
    """Check whether a string is a JSON object with at least one key."""
    return f"coalesce(len(json_keys({try_parse_json(text)})) > 0, false)"


def type_at(document: str, path: str) -> str:
    """Return DuckDB's name for the JSON type at a dotted path; null if the key is missing."""
    return f"json_type({try_parse_json(document)}, '$.{path}')"


def json_at(document: str, path: str) -> str:
    """Extract the JSON value at a dotted path."""
    return f"json_extract({try_parse_json(document)}, '$.{path}')"


def string_at(document: str, path: str) -> str:
    """Extract the string at a dotted path; null for any other type."""
    value = f"json_extract_string({try_parse_json(document)}, '$.{path}')"
    return f"(CASE WHEN {type_at(document, path)} = 'VARCHAR' THEN {value} END)"


def string_or_default(document: str, path: str, default: str) -> str:
    """Extract a string like `string_at`, returning `default` if the key is missing."""
    return (
        f"if({type_at(document, path)} IS NULL, {default}, {string_at(document, path)})"
    )


def select_strings(document: str, *keys: str) -> str:
    """Build a select list that extracts the string value of each key."""
    return ", ".join(f'{string_at(document, key)} AS "{key}"' for key in keys)


def number_at(document: str, path: str) -> str:
    """Extract the number at a dotted path; null for any other type."""
    is_number = f"{type_at(document, path)} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"(CASE WHEN {is_number} THEN TRY_CAST({json_at(document, path)} AS DOUBLE) END)"


def select_measures(payload: str) -> str:
    """Build a select list that extracts the four measures from a usage payload."""
    rides = number_at(payload, "rides")
    float_measures = ("distance", "moving_time", "elevation_gain")
    return ", ".join(
        [
            f"CASE WHEN {rides} = floor({rides}) THEN TRY_CAST({rides} AS BIGINT) END AS rides",
            *(f"{number_at(payload, name)} AS {name}" for name in float_measures),
        ]
    )


def json_array_to_list(document: str) -> str:
    """Convert a JSON array to a DuckDB list."""
    return f"json_extract({try_parse_json(document)}, '$[*]')"


def select_posexplode(array: str, position_alias: str, element_alias: str) -> str:
    """Build a select list that explodes an array into rows with zero-based positions."""
    return f"(generate_subscripts({array}, 1) - 1)::INT AS {position_alias}, unnest({array}) AS {element_alias}"


def normalize_label(text: str) -> str:
    """Lowercase ASCII letters and trim spaces; null if the result is empty."""
    letters = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
    return f"nullif(translate(trim({text}, ' '), {letters}), '')"


def product(name: str) -> str:
    """Normalize a product name with `normalize_label`, also collapsing repeated spaces."""
    return normalize_label(f"regexp_replace({name}, ' +', ' ', 'g')")


def count_where(condition: str) -> str:
    """Build an aggregate that counts the rows matching a condition."""
    return f"count(*) FILTER ({condition})"

"""Parse the service's JSON records into typed columns matching the raw table schemas."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from partlife.functions import ColumnOrName
from partlife.functions.documents import (
    boolean_at,
    default_if_absent,
    elements_at,
    json_at,
    parse_record,
    parse_records,
    string_at,
    project_keys,
)
from partlife.sources.schemas import (
    COMPONENT_FIELDS,
    COMPONENT_PAYLOADS,
    COMPONENT_TEXT_FIELDS,
    INSTALLATION_FIELDS,
    INSTALLATION_TEXT_FIELDS,
    TAG_LISTS,
)

# Bike-specific keys, excluding those shared with components and the embedded component array.
_BIKE_KEYS = ("default", "picture_attachment_id", "picture_url", "strava_bike")


def parse_list_records(text: ColumnOrName) -> Column:
    """Parse a list file into (`record`, `members`) structs, or null if it is not a JSON array."""
    return parse_records(text, COMPONENT_FIELDS + _BIKE_KEYS, "components")


def parse_detail_record(text: ColumnOrName) -> Column:
    """Parse a detail file into a (`record`, `members`) struct, or null if it is not an object."""
    return parse_record(text, ["component"], "installations")


def extract_strings(record: ColumnOrName, *keys: str) -> dict[str, Column]:
    """Extract the given top-level string fields as a mapping of key to column."""
    return {key: string_at(record, f"$.{key}") for key in keys}


def _struct(fields: dict[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def extract_notes(component: ColumnOrName) -> Column:
    """Extract a component's notes: an empty string for a missing key, null for JSON null."""
    return default_if_absent(
        component, "$.notes", string_at(component, "$.notes"), F.lit("")
    )


def extract_is_default(bike: ColumnOrName) -> Column:
    """Extract a bike's `default` flag: false for a missing key, null for JSON null."""
    return default_if_absent(
        bike, "$.default", boolean_at(bike, "$.default"), F.lit(False)
    )


def parse_component_record(record: ColumnOrName, fill_defaults: bool = True) -> Column:
    """Parse a component into a struct. With `fill_defaults`, missing notes default to empty."""
    fields = extract_strings(record, *COMPONENT_TEXT_FIELDS)
    if fill_defaults:
        fields["notes"] = extract_notes(record)
    return _struct(
        fields | {key: json_at(record, f"$.{key}") for key in COMPONENT_PAYLOADS}
    )


def extract_embedded_components(
    bike: ColumnOrName, members: ColumnOrName | None = None
) -> Column:
    """Extract a bike's components as variants, using `members` for oversized records."""
    embedded = elements_at(bike, "$.components")
    return embedded if members is None else F.coalesce(members, embedded)


def parse_bike_record(
    record: ColumnOrName, members: ColumnOrName | None = None
) -> Column:
    """Parse a bike into a struct, with embedded components from `record` or `members`."""
    embedded = extract_embedded_components(record, members)
    return _struct(
        {
            **extract_strings(record, "id", "name", "user_id"),
            "is_default": extract_is_default(record),
            **extract_strings(
                record, "picture_attachment_id", "picture_url", "retired_at"
            ),
            "usage": json_at(record, "$.usage"),
            "strava_bike": json_at(record, "$.strava_bike"),
            "components": F.transform(
                embedded, lambda element: parse_component_record(element)
            ),
        }
    )


def parse_history(entries: Column) -> Column:
    """Convert an array parsed with the `INSTALLATION_FIELDS` keys to typed installation structs."""
    return _parse_installations(
        entries, lambda tags: F.transform(elements_at(tags), _string)
    )


def parse_raw_history(record: ColumnOrName, members: ColumnOrName) -> Column:
    """Parse the installations from a `parse_detail_record` result.

    Tag lists remain JSON strings and default to `[]` only when the key is missing.
    """
    entries = F.coalesce(
        project_keys(members, INSTALLATION_FIELDS),
        elements_at(record, "$.installations", INSTALLATION_FIELDS),
    )
    return _parse_installations(
        entries, lambda tags: F.coalesce(json_at(tags), F.lit("[]"))
    )


def _string(value: Column) -> Column:
    return string_at(value)


def _parse_installations(
    entries: Column, parse_tags: Callable[[Column], Column]
) -> Column:
    def parse_installation(entry: Column) -> Column:
        text_fields = {key: _string(entry[key]) for key in INSTALLATION_TEXT_FIELDS}
        return _struct(text_fields | {key: parse_tags(entry[key]) for key in TAG_LISTS})

    return F.transform(entries, parse_installation)

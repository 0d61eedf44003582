"""Column expressions that extract measures from usage payloads and derive metrics from them."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from partlife.functions import ColumnOrName, as_column
from partlife.functions.documents import number_at, parse_payload, whole_number_at
from partlife.service import METRES_PER_KM, SECONDS_PER_HOUR

MEASURES = ("rides", "distance", "moving_time", "elevation_gain")


def extract_measures(payload: ColumnOrName) -> dict[str, Column]:
    """Extract a parsed usage payload's four measures by name. Only `rides` must be an integer."""
    return {
        name: (whole_number_at if name == "rides" else number_at)(payload, f"$.{name}")
        for name in MEASURES
    }


def riding_style_ratios(totals: Mapping[str, Column]) -> dict[str, Column]:
    """Compute ratios of `extract_measures` values that describe riding style rather than volume."""
    km = totals["distance"] / METRES_PER_KM
    return {
        "km_per_ride": F.try_divide(km, totals["rides"]),
        "km_per_hour": F.try_divide(km, totals["moving_time"] / SECONDS_PER_HOUR),
        "climb_per_km": F.try_divide(totals["elevation_gain"], km),
    }


def extract_distance(usage_json: ColumnOrName) -> Column:
    """Extract the distance in metres from a usage payload given as a JSON string."""
    return number_at(parse_payload(usage_json), "$.distance")


def convert_units(value: ColumnOrName, divisor: int) -> Column:
    """Return `value / divisor` rounded to two decimal places, with ties away from zero."""
    return F.round(as_column(value) / divisor, 2)


def decimal_mean(value: Column, places: int) -> Column:
    """Aggregate values with `places` decimal places into a mean rounded to the same precision.

    Values are scaled to integers before summing. Summing fractions would introduce floating-point
    error that depends on row order, so a mean exactly on a tie could round either way.
    """
    scale = float(10**places)
    return F.round(F.avg(F.rint(value * scale))) / scale

"""Validation and parsing for the service's request and response logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.functions import ColumnOrName
from partlife.functions.documents import is_array, is_object, parse_array, parse_object
from partlife.operators.keyed import with_column_once
from partlife.service import COMPONENT_ENDPOINT, HISTORY_ENDPOINT
from partlife.sources.records import parse_component_record, parse_history
from partlife.sources.schemas import INSTALLATION_FIELDS


def has_success_status() -> Column:
    """Return whether the HTTP status is 2xx. Never null."""
    return F.expr("(http_status BETWEEN 200 AND 299) IS TRUE")


def is_feed_delivered() -> Column:
    """Return whether a `feed_requests` row has a 2xx status and no failure. Never null."""
    return has_success_status() & F.isnull("failure")


def is_valid_response() -> Column:
    """Return whether a `detail_responses` row is 2xx with its endpoint's JSON type. Never null."""
    endpoint = F.col("endpoint")
    is_well_formed = (
        F.when(endpoint == COMPONENT_ENDPOINT, is_object("body"))
        .when(endpoint == HISTORY_ENDPOINT, is_array("body"))
        .otherwise(False)
    )
    return has_success_status() & is_well_formed


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the `detail_responses` rows that are valid for building a detail document."""
    return (
        with_column_once(responses, "_is_good", is_valid_response())
        .filter("_is_good")
        .drop("_is_good")
    )


def with_document(
    response_pairs: DataFrame, component_body: ColumnOrName, history_body: ColumnOrName
) -> DataFrame:
    """Add typed `component` and `installations` columns parsed from two valid response bodies.

    As in the rest of the detail store, missing keys and JSON nulls both become null.
    """
    entries = parse_array(history_body, INSTALLATION_FIELDS)
    document_columns = {
        "component": parse_component_record("_record", fill_defaults=False),
        "installations": parse_history(entries),
    }
    parsed = with_column_once(response_pairs, "_record", parse_object(component_body))
    return parsed.withColumns(document_columns).drop("_record")

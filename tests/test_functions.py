"""Tests for column expressions on edge-case values. The malformed JSON is synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from partlife.functions import documents, names, times
from partlife.functions.usage import convert_units, decimal_mean
from partlife.service import UNSET_TIME


@pytest.fixture
def assert_maps(spark):
    """Assert that an expression over a column `x` maps each input to its expected output."""

    def check(expression, expected: dict, data_type: str = "string") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"x {data_type}"
        )
        assert dict(input_df.select("x", expression).collect()) == expected

    return check


def test_parse_timestamp_requires_full_datetime_with_timezone(assert_maps):
    invalid_timestamps = [
        None,
        UNSET_TIME,
        "",
        "1970-01-01",
        "1970-01-01T00:00:00",
        "1970-01-01 00:00:00Z",
        "1970-02-30T00:00:00Z",
        "1970-01-01T24:00:00Z",
        "1970-01-01T00:00:00Z\n",
    ]
    assert_maps(
        F.unix_micros(times.parse_timestamp("x")),
        {"1970-01-01T00:00:01.5Z": 1_500_000, "1970-01-01T09:30:00+09:30": 0}
        | dict.fromkeys(invalid_timestamps),
    )


def test_utc_date_ignores_session_timezone(assert_maps, settings):
    settings({"spark.sql.session.timeZone": "America/Los_Angeles"})
    assert_maps(
        times.utc_date(times.parse_timestamp("x")),
        {
            "2024-03-01T23:30:00-02:00": date(2024, 3, 2),
            "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
        },
    )


def test_parse_array_requires_entire_input_to_be_array(assert_maps):
    invalid = [
        None,
        "",
        "null",
        "{}",
        "[1",
        "[1,]",
        "[1] x",
        "[1]]",
        "[1],[2]",
        "[1]}]",
        "['a']",
    ]
    assert_maps(
        F.array_size(documents.parse_array("x")),
        {"[]": 0, " [1, null]\n": 2} | dict.fromkeys(invalid),
    )


def test_parse_payload_requires_key_but_allows_null_value(assert_maps):
    invalid = [None, "null", "{}", "{ }", '["a"]', '{"a": 1', '{"a": 1}}']
    assert_maps(
        documents.parse_payload("x").isNotNull(),
        {'{"rides": null}': True, '\n{\n"": 0}': True} | dict.fromkeys(invalid, False),
    )


@pytest.mark.parametrize(
    "reader, accepted",
    [
        (documents.string_at, {'"12"': "12", '"true"': "true"}),
        (documents.number_at, {"12": 12.0, "12.0": 12.0, "1.5": 1.5, "1e30": 1e30}),
        (documents.whole_number_at, {"12": 12, "12.0": 12}),
        (documents.boolean_at, {"true": True}),
    ],
)
def test_type_mismatch_returns_null(assert_maps, reader, accepted):
    values = [
        '"12"',
        '"true"',
        "12",
        "12.0",
        "1.5",
        "1e30",
        "1e999",
        "true",
        "null",
        "[1]",
        "{}",
    ]
    assert_maps(
        reader(documents.parse_object("x"), "$.key"),
        {f'{{"key": {value}}}': accepted.get(value) for value in values} | {"{}": None},
    )


def test_convert_units_rounds_half_away_from_zero(assert_maps):
    assert_maps(
        convert_units("x", 1000), {1005.0: 1.01, -1005.0: -1.01, 1004.9: 1.0}, "double"
    )


def test_decimal_mean_rounds_half_up(spark):
    df = spark.createDataFrame([(1.0,), (1.01,), (None,)], "x double")
    assert df.agg(decimal_mean(F.col("x"), 2)).first()[0] == 1.01


def test_product_names_normalize_only_ascii_case_and_spaces(assert_maps):
    assert_maps(
        names.normalize_product_name("x"),
        {"  Big   RING ": "big ring", "Ä\t": "Ä\t", "  ": None},
    )


def test_file_stems(assert_maps):
    assert_maps(
        names.file_stem(F.lit("c1"), "x"),
        {"brake pad/rear": "c1--brake-pad-rear", None: "c1--unknown", "": "c1--"},
    )


def test_trailing_content_after_json_value_is_rejected(assert_maps):
    suffixes = [',"x":2', "}]]] junk", ",2", "] junk", ',"', ",", " []"]
    for value, is_valid, parse in (
        ("[1]", documents.is_array, documents.parse_array),
        ('{"a":1}', documents.is_object, documents.parse_payload),
    ):
        expected = {value + suffix: [False] * 2 for suffix in suffixes} | {
            f" {value}\n": [True] * 2
        }
        assert_maps(F.array(is_valid("x"), parse("x").isNotNull()), expected)


def test_is_json_accepts_only_strict_json(assert_maps):
    invalid = [
        None,
        "",
        " ",
        "NaN",
        "[Infinity]",
        "'a'",
        "01",
        "1 2",
        "{a: 1}",
        '"\t"',
        "[1] // c",
    ]
    valid = ["null", " 7\n", '""', "1e999", '{"a": 1, "a": 2}', '["\\ud800"]']
    assert_maps(
        documents.is_json("x"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )

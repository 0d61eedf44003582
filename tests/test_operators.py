"""Tests comparing generic operators with brute-force results, using a hot key split across tasks."""

import json
import json
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from partlife.functions.documents import parse_payload
from partlife.operators import ordered
from partlife.operators.browsing import paginate
from partlife.operators.intervals import merge_periods, find_overlapping_pairs
from partlife.operators.keyed import diff_by_key, lookup, flag_duplicates
from partlife.operators.open_columns import (
    extract_extra_entries,
    widen,
    with_extra_keys_listed,
)
from partlife.operators.quantiles import exact_quantiles
from partlife.operators.spelling import find_spelling_corrections
from tests.comparing import get_physical_plan, rows_of

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

SKEWED_KEYS = ["hot"] * 8 + [None, None, "a", "b", "y", "z"]


@pytest.fixture
def numbers(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(SKEWED_KEYS), n, rng.choice([None, *range(-3, 9)]))
        for n in range(400)
    ]
    return spark.createDataFrame(
        [*rows, ("single", 400, 5)], "key string, n int, value bigint"
    )


@pytest.fixture
def spans() -> list[tuple]:
    rng = random.Random(2)
    starts = [rng.randrange(200) for _ in range(150)]
    return [
        (
            rng.choice(SKEWED_KEYS),
            n,
            start,
            None if start > 190 else start + rng.randint(1, 5),
        )
        for n, start in enumerate(starts)
    ]


def create_periods_df(spark, spans):
    return spark.createDataFrame(spans, "key string, id int, a int, b int").selectExpr(
        "key",
        "id",
        "timestamp_seconds(a) AS start_at",
        "timestamp_seconds(b) AS end_at",
    )


def test_running_aggregates_match_window_functions(numbers):
    actual_df = ordered.with_running_aggregates(
        numbers,
        ["key"],
        [F.desc("n")],
        {
            "position": ordered.running_row_number(),
            "total": ordered.running_sum("value"),
            "sign": ordered.running_product(F.signum(F.col("value") + 0.5)),
            "record": ordered.preceding_max("value"),
            "before": ordered.previous_row("value"),
        },
        {"rises": ordered.running_sum(F.expr("int(value > before.value)"))},
    )
    window = Window.partitionBy("key").orderBy(F.desc("n"))
    expected_df = numbers.withColumns(
        {
            "position": F.row_number().over(window),
            "total": F.sum("value").over(window),
            "sign": F.product(F.signum(F.col("value") + 0.5)).over(window),
            "record": F.max("value").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "before": F.lag(F.struct("value")).over(window),
        }
    ).withColumn("rises", F.sum(F.expr("int(value > before.value)")).over(window))
    assert rows_of(actual_df) == rows_of(expected_df)


def test_running_aggregates_split_hot_key_across_tasks(numbers):
    numbered_df = ordered.with_running_aggregates(
        numbers, ["key"], ["n"], {"position": ordered.running_row_number()}
    )
    hot_key_df = numbers.sparkSession.read.parquet(*numbered_df.inputFiles()).filter(
        "key = 'hot'"
    )
    assert hot_key_df.select("_metadata.file_name").distinct().count() > 1


def test_pagination_numbers_rows_and_pages_globally(numbers):
    pages_df = paginate(numbers, ["n"], page_size=7)
    assert rows_of(pages_df, "n", "row_no", "page_no") == [
        (n, n + 1, n // 7 + 1) for n in range(401)
    ]


def test_quantiles_match_numpy(numbers):
    probabilities = {"low": 0.0, "tenth": 0.1, "middle": 0.5, "high": 1.0}
    non_null_rows = numbers.dropna(subset="value").collect()
    actual = exact_quantiles(numbers, ["key"], "value", probabilities).collect()
    assert {row.key for row in actual} == {row.key for row in non_null_rows}
    for key, n, *quantiles in actual:
        group_values = [row.value for row in non_null_rows if row.key == key]
        assert n == len(group_values)
        assert quantiles == pytest.approx(
            np.quantile(group_values, list(probabilities.values()))
        )


def test_merged_periods_are_maximal_contiguous_intervals(spark, spans):
    open_end_sentinel = 999
    covered = {
        (key, t)
        for key, _, start, end in spans
        for t in range(start, end or open_end_sentinel)
    }
    expected = {
        (
            key,
            t,
            next(
                end
                for end in range(t, open_end_sentinel + 1)
                if (key, end) not in covered
            ),
        )
        for key, t in covered
        if (key, t - 1) not in covered
    }
    merged_df = merge_periods(create_periods_df(spark, spans), ["key"]).selectExpr(
        "key",
        "unix_seconds(start_at)",
        f"coalesce(unix_seconds(end_at), {open_end_sentinel})",
    )
    actual = rows_of(merged_df)
    assert set(actual) == expected and len(actual) == len(expected)


def test_finds_all_overlapping_pairs_across_runs(spark, spans):
    expected = [
        (a[1], b[1])
        for a, b in combinations(spans, 2)
        if a[0] == b[0] and max(a[2], b[2]) < min(a[3] or 999, b[3] or 999)
    ]
    pairs_df = find_overlapping_pairs(
        create_periods_df(spark, spans), ["key"], "id", run_length=2
    )
    ids_df = pairs_df.selectExpr(
        "least(earlier_id, later_id)", "greatest(earlier_id, later_id)"
    )
    assert rows_of(ids_df) == expected


def test_hot_key_lookup_uses_skew_join_against_aggregated_table(spark):
    skewed_df = spark.range(0, 30_000, 1, 16).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS key", "md5(string(id))"
    )
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    counts = joined_df.toArrow()["count"].to_pylist()
    assert sorted(counts) == [1] * 15_000 + [15_000] * 15_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_flags_duplicates_after_first_row_per_non_null_key(numbers):
    first_positions = {row[1] for row in numbers.groupBy("key").min("n").collect()}
    null_key_positions = {n for (n,) in rows_of(numbers.filter("key IS NULL"), "n")}
    expected = [
        (n,) for n in range(401) if n not in first_positions | null_key_positions
    ]
    assert (
        rows_of(flag_duplicates(numbers, "key", "n").filter("is_repeat"), "n")
        == expected
    )


def test_diff_by_key_is_null_safe(spark):
    schema = "key string, value int"
    before_df = spark.createDataFrame(
        [(None, None), ("same", None), ("gone", 1)], schema
    )
    after_df = spark.createDataFrame([(None, 2), ("same", None), ("new", None)], schema)
    assert rows_of(diff_by_key(before_df, after_df, ["key"]), "key", "change") == [
        (None, "update"),
        ("gone", "delete"),
        ("new", "insert"),
    ]


@pytest.fixture
def open_rows(spark):
    payloads = [
        {"id": 9, "n": 1, "x": 1, "mixed": "1", "ID": True, "a.`b`": [1]},
        {"n": 2, "x": 1.5, "mixed": 1, "never": None},
    ]
    df = spark.createDataFrame(
        enumerate(map(json.dumps, payloads)), "id int, payload string"
    )
    return df.select("id", extract_extra_entries(parse_payload("payload"), ["id"]))


def test_each_payload_key_becomes_a_typed_column(open_rows):
    assert widen(open_rows).orderBy("id").toArrow().to_pydict() == {
        "id": [0, 1],
        "payload_ID": [True, None],
        "a.`b`": ["[1]", None],
        "mixed": ['"1"', "1"],
        "n": [1, 2],
        "never": [None, None],
        "x": [1.0, 1.5],
    }


def test_renames_only_empty_keys_and_case_collisions(spark):
    keys = [
        "",
        "ID",
        "_KEY",
        "_extra",
        "_key",
        "_rank",
        "_source",
        "_source_",
        "payload_ID",
    ]
    payload = F.parse_json(F.lit(json.dumps({key: key for key in keys})))
    df = spark.range(1).select(
        "id", F.expr("'own' AS _source"), extract_extra_entries(payload, ["id"])
    )
    assert widen(df).first().asDict() == {
        "id": 0,
        "_source__": "own",
        **{"payload_": "", "payload_ID_": "ID", "payload__key": "_key"},
        **{
            key: key
            for key in ("_KEY", "_extra", "_rank", "_source", "_source_", "payload_ID")
        },
    }


def test_lists_extra_keys_with_non_null_values(open_rows):
    expected = [(0, "ID,a.`b`,mixed,n,x"), (1, "mixed,n,x")]
    assert rows_of(with_extra_keys_listed(widen(open_rows))) == expected


def test_corrects_only_rare_similar_spellings(spark):
    word_counts = {
        "chain": 50,
        "chan": 1,
        "chian": 2,
        "chaiin": 1,
        "chair": 30,
        "rotor": 1,
    }
    corrections_df = find_spelling_corrections(
        spark.createDataFrame(word_counts.items(), "text string, uses bigint")
    )
    assert rows_of(corrections_df) == [
        ("chaiin", "chain"),
        ("chan", "chain"),
        ("chian", "chain"),
    ]

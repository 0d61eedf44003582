"""Tests for conversation repair against an exhaustive edit search. All turns are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from partlife.llm import repair_grammar as grammar
from partlife.llm.conversations import apply_edits, plan_edits, repair_report
from partlife.llm.repair_grammar import EditCosts
from tests.comparing import rows_of
from tests.llm.plain_conversations import (
    find_min_cost_repair,
    group_ordered_turns,
    build_expected_report,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}
CLASHING_NAMES = (
    "count",
    "digest",
    "position",
    "before",
    "fault",
    "step",
    "edit",
    "cost",
    "key",
)


def random_turns(
    rng: random.Random, conv_id: int | None, num_turns: int
) -> list[tuple]:
    roles = ["user", "assistant"] * 5 + ["system", "system", "tool", "usher", "", None]
    texts = [None, "", " \t\n", "Hello.", "Hello.", "cut", "No break.\xa0", "Sure!\n "]
    return [
        (
            conv_id,
            rng.choice([turn] * 8 + [turn + 3, None]),
            rng.choice(roles),
            rng.choice(texts) if rng.random() < 0.3 else f"{rng.random()} é?",
        )
        for turn in range(num_turns)
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=3, delete=4, insert=1, truncated=2)]
)
def test_chart_parser_finds_min_cost_repair_for_all_short_sequences(costs):
    chart = grammar.ParseChart(costs)
    for symbols in (
        symbols
        for length in range(1, 5)
        for symbols in product("suaoUA-", repeat=length)
    ):
        turns = [
            (
                n,
                ROLES.get(symbol.lower()),
                "" if symbol == "-" else f"{n}{'.' * symbol.islower()}",
            )
            for n, symbol in enumerate(symbols)
        ]
        cell = chart.parse("".join(symbols))
        best = min(cell[name] for name in grammar.ACCEPTING_SYMBOLS if name in cell)
        assert best == find_min_cost_repair(turns, costs)[:2], symbols


def test_rejects_zero_edit_cost():
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Which chain?"),
        (1, 1, "user", "Which chain?"),
        (1, 2, "user", "The waxed one."),
        (1, 5, "assistant", " "),
        (1, 6, "user", "And the"),
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA)
    edits_df = plan_edits(turns_df)
    assert rows_of(repair_report(turns_df, edits_df))[0][:8] == (
        1,
        2,
        1,
        1,
        1,
        2,
        7,
        "KKDRDD",
    )
    assert rows_of(apply_edits(turns_df, edits_df)) == [
        (1, 0, "K", 0, "system", "Be brief."),
        (1, 1, "K", 1, "user", "Which chain?"),
        (1, 3, "R", 2, "assistant", "The waxed one."),
    ]


@pytest.mark.parametrize(
    "costs, chart_turns, fan_in",
    [(EditCosts(), 16, 1024), (EditCosts(2, 3, 1, 1), 3, 4)],
)
def test_edge_case_repairs_match_exhaustive_search(
    spark, as_on_a_cluster, costs, chart_turns, fan_in
):
    rng = random.Random(chart_turns)
    rows = [row for n in range(300) for row in random_turns(rng, n, rng.randint(1, 20))]
    rows += (
        random_turns(rng, None, 150)
        + rows[:40]
        + [(-1, 0, "user", "long " * 200_000 + ".")]
    )
    rows += [(-1, 1, "assistant", "Yes.")] + [(-2, None, None, None)] * 2
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(CLASHING_NAMES, F.lit(0))
    )
    edits_df = plan_edits(turns_df, costs, chart_turns, fan_in)
    turns_by_conv_id = group_ordered_turns(rows)
    assert rows_of(repair_report(turns_df, edits_df)) == [
        build_expected_report(*conversation, costs)
        for conversation in turns_by_conv_id.items()
    ]
    assert [
        (row[0], *row[-2:]) for row in rows_of(apply_edits(turns_df, edits_df))
    ] == [
        (conv_id, *turn)
        for conv_id, conv_turns in turns_by_conv_id.items()
        for turn in find_min_cost_repair(conv_turns, costs)[2]
    ]


def test_skewed_conversation_is_repaired_in_chunks(spark, as_on_a_cluster):
    turns_df = spark.range(60_000).selectExpr(
        "7L AS conv_id",
        "least(id, 40000) AS turn",
        "IF(least(id, 40000) % 2 = 0 OR id = 20001, 'user', 'assistant') AS role",
        "least(id, 40000) || '.' AS text",
    )
    (report,) = repair_report(turns_df, plan_edits(turns_df)).collect()
    assert report.audit == "K" * 20_001 + "R" + "K" * 19_998 + "D" * 20_000
    assert (report.duplicate, report.cost) == (19_999, 1 + 2 * 20_000)


def test_handles_conversations_without_turns(spark):
    turns_df = spark.createDataFrame([], TURNS_SCHEMA)
    edits_df = plan_edits(turns_df)
    assert (
        apply_edits(turns_df, edits_df).count()
        == repair_report(turns_df, edits_df).count()
        == 0
    )
    conv_ids_df = spark.createDataFrame([(4,), (4,)], "conv_id long")
    assert rows_of(repair_report(turns_df, edits_df, conv_ids_df)) == [
        build_expected_report(4, [])
    ]

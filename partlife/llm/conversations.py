"""Repair conversation structure with weighted CYK parsing.

A valid conversation is either empty or an optional system turn followed by pairs of user and
assistant turns. The minimum-cost edit sequence is the best parse under `repair_grammar`.

Parsing never requires a whole conversation in one task. Turns are numbered across partitions and
split into short spans, each with its own parse chart. The chart cells are merged level by level,
and the option chosen for the root span is propagated back down. Only text digests are carried along.
"""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from partlife.llm import repair_grammar as grammar
from partlife.llm.frames import make_arrow_udf, prepare_python_tasks
from partlife.operators.keyed import lookup, flag_duplicates, union_all
from partlife.operators.ordered import (
    running_row_number,
    previous_row,
    with_running_aggregates,
)
from partlife.storage.scratch import materialize, materialize_with_metric

ISSUE_TYPES = ("blank", "duplicate", "truncated")

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_OPTIONS_SCHEMA = "array<struct<cost: bigint, audit: string, nonterminal: string>>"
_OPTION_ARROW_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "nonterminal": pa.string()}
)
_REPORTS_PER_BATCH = 4096


def diagnose(turns: DataFrame) -> DataFrame:
    """Number each (`conv_id`, `turn`, `role`, `text`) row in its conversation and flag its issues.

    Rows are ordered by turn, role and text, nulls first, and `position` is 1-based. `fault` is the
    first issue that applies: blank (null or blank text), duplicate (same role and text as an
    earlier row) or truncated (no sentence-ending punctuation). `gap` counts the turn numbers
    missing before the row, and `is_illegal` flags an invalid transition from the previous role.
    Roles are identified by their first letter, and any transition involving a null role is invalid.
    The text is replaced by its `digest`. Other columns are ignored.
    """
    turn_keys = ["conv_id", "turn", "role"]
    duplicate_keys = materialize(turns.groupBy(*turn_keys).count().where("count > 1"))
    annotated = lookup(
        turns.select(*turn_keys, "text"), duplicate_keys, turn_keys
    ).select(
        *turn_keys,
        _digest(),
        F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1)).alias("ending"),
        F.when(F.isnotnull("count"), F.col("text")).alias("tied_text"),
        # The order of identical rows does not matter, so salt them to spread them across tasks.
        F.spark_partition_id().alias("salt"),
    )
    aggregates = {
        "position": running_row_number(),
        "before": previous_row("turn", "role"),
    }
    ordered = with_running_aggregates(
        annotated, ["conv_id"], ["turn", "role", "tied_text", "salt"], aggregates
    )
    dedup_key = F.struct("conv_id", "role", "digest")
    flagged = flag_duplicates(
        ordered.withColumn("content", dedup_key), "content", "position"
    )

    issue_type = (
        F.when(F.coalesce("ending", F.lit("")) == "", "blank")
        .when(F.col("is_repeat"), "duplicate")
        .when(~F.col("ending").isin(*_SENTENCE_ENDS), "truncated")
    )
    is_valid_transition = F.expr("left(before.role, 1) || left(role, 1)").isin(
        *grammar.VALID_ROLE_PAIRS
    )
    return flagged.select(
        *turn_keys,
        "position",
        "digest",
        issue_type.alias("fault"),
        F.expr("bigint(greatest(turn - before.turn - 1, 0)) AS gap"),
        (F.isnotnull("before") & ~is_valid_transition.eqNullSafe(True)).alias(
            "is_illegal"
        ),
    )


def plan_edits(
    turns: DataFrame,
    costs: grammar.EditCosts = grammar.EditCosts(),
    turns_per_span: int = 16,
    fan_in: int = 1024,
) -> DataFrame:
    """Return the minimum-cost edits per conversation, breaking ties lexicographically by edit code.

    The result has the rows of `diagnose` plus one row per insertion. It adds a `step` that
    increases within the conversation, the `edit` code (D, I, K or R), its `cost`, and the
    `new_role` of each turn that is not deleted. Blank and duplicate rows are always deleted. A null
    `conv_id` is treated as a regular id, and empty input produces no edits. `turns_per_span` and
    `fan_in` limit how much of a conversation a task holds in memory and do not affect the result.
    """
    role_initial = F.left("role", F.lit(1))
    role_symbol = F.when(
        role_initial.isin(*grammar.ROLE_INITIALS), role_initial
    ).otherwise(grammar.OTHER_ROLE)
    terminal = (
        F.when(F.isnull("fault"), role_symbol)
        .when(F.col("fault") == "truncated", F.upper(role_symbol))
        .otherwise(grammar.FORCED_DELETE)
    )
    diagnosed = diagnose(turns).withColumn("terminal", terminal)
    turn_struct = F.struct("position", *diagnosed.drop("conv_id", "position").columns)
    spans = diagnosed.groupBy(
        "conv_id", F.expr(f"(position - 1) DIV {turns_per_span} AS span")
    ).agg(F.sort_array(F.collect_list(turn_struct)).alias("members"))
    chart = grammar.ParseChart(costs)

    def parse(terminals: pa.Array) -> pa.Array:
        return _to_options_array(map(chart.parse, terminals.to_pylist()))

    parse_udf = make_arrow_udf(turns.sparkSession, parse, _OPTIONS_SCHEMA)
    spans = spans.withColumn("options", parse_udf(F.array_join("members.terminal", "")))
    return _explode_audits(_with_choice(spans, fan_in), costs, turns_per_span)


def apply_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the repaired turns: `conv_id`, `step`, `edit`, the original `turn`, `role` and `text`.

    Inserted turns have empty text and a null `turn`.
    """
    repaired = _with_text(edits.where("edit != 'D'"), turns)
    return repaired.selectExpr(
        "conv_id", "step", "edit", "turn", "new_role AS role", "text"
    )


def repair_report(
    turns: DataFrame, edits: DataFrame, ids: DataFrame | None = None
) -> DataFrame:
    """Summarize the issues and repairs for each `conv_id`.

    Reports `gaps`, a count for each of `ISSUE_TYPES`, `illegal` role transitions, `cost`, `audit`
    and `repaired_sha256`, the digest of the repaired `role:text` lines. The digest must be computed
    sequentially, so each conversation streams through a single task, which holds one byte per edit.
    Conversations that appear only in `ids` are reported as empty.
    """
    report_rows = edits if ids is None else union_all([edits, ids.select("conv_id")])
    totals = report_rows.groupBy("conv_id").agg(
        F.zeroifnull(F.sum("gap")).alias("gaps"),
        *(
            F.count_if(F.col("fault") == issue_type).alias(issue_type)
            for issue_type in ISSUE_TYPES
        ),
        F.count_if("is_illegal").alias("illegal"),
        F.zeroifnull(F.sum("cost")).alias("cost"),
    )
    defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return lookup(
        totals, _build_transcripts(_with_text(edits, turns)), ["conv_id"]
    ).fillna(defaults)


def _digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _to_options_array(cells: Iterable[grammar.Cell]) -> pa.Array:
    """Convert each chart cell to a list of repair options sorted by audit string."""
    option_lists = (
        [(*repair, symbol) for symbol, repair in cell.items()] for cell in cells
    )
    return pa.array(
        [sorted(options, key=itemgetter(1, 2)) for options in option_lists],
        pa.list_(_OPTION_ARROW_TYPE),
    )


def _with_choice(spans: DataFrame, fan_in: int) -> DataFrame:
    """Add `choice`, the entry of each span's `options` used by the conversation's best repair.

    In a parent span, each child option is encoded as a single digit: its index in `options`. The
    digits sort in the same order as the audit strings they encode, so audit length stays bounded
    regardless of conversation length.
    """
    spans, max_span = materialize_with_metric(spans, F.max("span"))
    accepting_options = F.filter(
        "options", lambda option: option.nonterminal.isin(*grammar.ACCEPTING_SYMBOLS)
    )
    if not max_span:
        return spans.withColumn("choice", F.array_min(accepting_options))

    last_spans = (
        spans.where("span > 0").groupBy("conv_id").agg(F.max("span").alias("last"))
    )
    child_struct = F.expr("struct(span, span = last AS is_last, options)")
    merge_udf = make_arrow_udf(spans.sparkSession, _merge_span_options, _OPTIONS_SCHEMA)
    parent_spans = (
        lookup(spans, last_spans, ["conv_id"], "inner")
        .groupBy("conv_id", F.expr(f"span DIV {fan_in} AS longer"))
        .agg(F.sort_array(F.collect_list(child_struct)).alias("parts"))
        .select(
            "conv_id",
            F.col("longer").alias("span"),
            merge_udf("parts").alias("options"),
        )
    )
    child_choices = (
        _with_choice(parent_spans, fan_in)
        .select("conv_id", "span", F.posexplode(F.split("choice.audit", "")))
        .selectExpr("conv_id", f"span * {fan_in} + pos AS span", "int(col) AS pick")
    )
    choice = F.coalesce(F.get("options", F.col("pick")), F.array_min(accepting_options))
    return lookup(spans, child_choices, ["conv_id", "span"]).withColumn(
        "choice", choice
    )


def _merge_span_options(spans: pa.Array) -> pa.Array:
    def encode_options(child: dict) -> grammar.Cell:
        # An insertion between two child spans is assigned to the later one. That way no audit of a
        # child is a prefix of another, and their sort order does not depend on what follows.
        return {
            option["nonterminal"]: (option["cost"], str(index))
            for index, option in enumerate(child["options"])
            if child["is_last"] or not option["audit"].endswith("I")
        }

    return _to_options_array(
        grammar.merge_spans([*map(encode_options, children.as_py())])
        for children in spans
    )


def _explode_audits(
    spans: DataFrame, costs: grammar.EditCosts, turns_per_span: int
) -> DataFrame:
    """Explode each span's chosen audit string into one row per edit."""
    edit = F.col("edit")
    input_index = "length(replace(left(choice.audit, pos), 'I'))"
    output_index = "length(replace(left(choice.audit, pos), 'D'))"
    is_user = f"startswith(choice.nonterminal, 'u') = ({output_index} % 2 = 0)"
    truncation_penalty = F.when(
        F.col("member.fault") == "truncated", costs.truncated
    ).otherwise(0)
    cost = (
        F.when(edit == "D", costs.delete)
        .when(edit == "I", costs.insert)
        .when(edit == "R", costs.rerole + truncation_penalty)
        .otherwise(truncation_penalty)
    )
    new_role = F.when(edit == "K", F.col("member.role")).when(
        edit != "D", F.expr(f"IF({is_user}, 'user', 'assistant')")
    )
    return (
        spans.select(
            "*", F.posexplode(F.split("choice.audit", "")).alias("pos", "edit")
        )
        .withColumn(
            "member", F.when(edit != "I", F.get("members", F.expr(input_index)))
        )
        .select(
            "conv_id",
            F.expr(f"span * {2 * turns_per_span + 2} + pos AS step"),
            "edit",
            cost.cast("long").alias("cost"),
            new_role.alias("new_role"),
            "member.*",
        )
        .drop("terminal")
    )


def _with_text(edits: DataFrame, turns: DataFrame) -> DataFrame:
    # Including `conv_id` in the join key keeps a common greeting from becoming a hot key. Within a
    # conversation, duplicates after the first occurrence are deleted and skip the join.
    join_key = F.struct("conv_id", "digest").alias("key")
    texts = (
        turns.select("conv_id", _digest(), "text")
        .select(join_key, "text")
        .dropDuplicates(["key"])
    )
    needs_text = F.col("edit").isin("K", "R")
    joined = (
        edits.where(needs_text).select("*", join_key).join(texts, "key").drop("key")
    )
    return joined.unionByName(edits.where(~needs_text).withColumn("text", F.lit("")))


def _build_transcripts(edits: DataFrame) -> DataFrame:
    prepare_python_tasks(edits.sparkSession)
    schema = edits.selectExpr(
        "conv_id", "edit AS audit", "text AS repaired_sha256"
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def iter_summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for conv_id, steps in groupby(rows, itemgetter(0)):
            audit = bytearray()
            digest = hashlib.sha256()
            separator = b""
            for _, edit, line in steps:
                audit.append(edit)
                if line is not None:
                    digest.update(separator + line)
                    separator = b"\n"
            yield conv_id, audit.decode(), digest.hexdigest()

    def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for summaries in batched(iter_summaries(batches), _REPORTS_PER_BATCH):
            yield pa.record_batch(list(zip(*summaries)), arrow_schema)

    return (
        edits.repartition("conv_id")
        .sortWithinPartitions("conv_id", "step")
        .selectExpr("conv_id", "ascii(edit)", "binary(new_role || ':' || text)")
        .mapInArrow(summarize, schema)
    )

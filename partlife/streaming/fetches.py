"""Streaming jobs over the component detail response log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.functions.times import to_micros, micros_between
from partlife.operators.keyed import first_per_key, lookup, union_all
from partlife.plans import refresh
from partlife.plans.refresh import FETCH_KEY
from partlife.service import COMPONENT_ENDPOINT, HISTORY_ENDPOINT
from partlife.sources.responses import (
    filter_valid_responses,
    has_success_status,
    is_valid_response,
)
from partlife.sources.tables import stream_table
from partlife.storage.keyed_table import DELETED, KeyedTable
from partlife.storage.scratch import discard, materialize, new_scratch_path
from partlife.streaming.runner import (
    process_available_batches,
    upsert_stream,
    deduplicate_within_batches,
)

# A response that takes longer than this to reach the log is late.
MAX_LATENESS = timedelta(minutes=10)
# Maximum expected time gap between the component and history responses of a fetch.
PAIRING_TOLERANCE = timedelta(minutes=5)

_OUTCOMES = ("good", "http_errors", "network_errors", "bad_bodies")


def stream_detail_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest detail document per component, pairing responses across micro-batches.

    Responses are stored in a table instead of streaming state because any of them may still be
    paired with a later arrival.
    """
    root = output or new_scratch_path(spark, "documents")
    documents_table = KeyedTable(spark, root, ["component_id"])
    responses_table = KeyedTable(spark, f"{root}/halves", FETCH_KEY)
    responses = stream_table(spark, data_dir, "detail_responses")
    version = F.struct("paired_at", "run_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_df = incoming_df = materialize(refresh.get_latest_responses(batch_df))
        if responses_table.exists():
            latest_aggs = (
                F.max(column).alias(column) for column in ("record", "history")
            )
            combined_df = incoming_df.unionByName(responses_table.rows_for(incoming_df))
            affected_df = materialize(combined_df.groupBy(*FETCH_KEY).agg(*latest_aggs))
        latest_df = first_per_key(
            refresh.filter_complete_pairs(affected_df), ["component_id"], version.desc()
        )
        if documents_table.exists():
            stored_df = documents_table.rows_for(affected_df).select(
                "component_id", version.alias("stored")
            )
            # An equal version is the stored pair with a newer copy of its earlier response.
            is_current = F.isnull("stored") | (version >= F.col("stored"))
            latest_df = (
                latest_df.join(stored_df, "component_id", "left")
                .filter(is_current)
                .drop("stored")
            )
        documents_table.merge(refresh.parse_response_pairs(latest_df), batch_id)
        responses_table.merge(affected_df, batch_id)
        discard(incoming_df, affected_df)

    process_available_batches(responses, root, process_batch)
    schema = refresh.parse_response_pairs(refresh.pair_responses(responses)).schema
    summary_columns = refresh.document_summary_columns()
    return documents_table.read_or_empty(schema).select(
        "component_id", "run_id", "paired_at", *summary_columns
    )


def fetch_health(responses: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Count request outcomes per endpoint in one-hour windows that slide every 15 minutes."""
    outcome = (
        F.when(F.isnull("http_status"), "network_errors")
        .when(~has_success_status(), "http_errors")
        .when(is_valid_response(), "good")
        .otherwise("bad_bodies")
    )
    is_late = micros_between("fetched_at", "logged_at") > to_micros(MAX_LATENESS)
    classified_df = responses.select(
        "response_id",
        "fetched_at",
        "endpoint",
        outcome.alias("outcome"),
        is_late.alias("is_late"),
    )
    classified_df = deduplicate_within_batches(classified_df)
    if max_lateness:
        classified_df = classified_df.withWatermark("fetched_at", max_lateness)
    return (
        classified_df.dropDuplicates(["response_id", "fetched_at"])
        .groupBy(F.window("fetched_at", "1 hour", "15 minutes"), "endpoint")
        .agg(
            F.count("*").alias("requests"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in _OUTCOMES),
            F.count_if("is_late").alias("late"),
        )
        .selectExpr(
            "window.start AS window_start", "endpoint", "requests", *_OUTCOMES, "late"
        )
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_lateness: str | None = None,
) -> DataFrame:
    """Maintain sliding-window counts of detail request outcomes to detect outages.

    By default there is no watermark, so all late rows are counted and state is unbounded. A
    `max_lateness` such as "7 days" bounds the state and drops rows that arrive later than that.
    """
    root = output or new_scratch_path(spark, "fetch-health")
    table = KeyedTable(spark, root, ["window_start", "endpoint"])
    window_counts = fetch_health(
        stream_table(spark, data_dir, "detail_responses"), max_lateness
    )
    upsert_stream(window_counts, table)
    return table.read_or_empty(window_counts.schema)


def _get_pairing_candidates(responses: DataFrame) -> DataFrame:
    is_component = F.col("endpoint") == COMPONENT_ENDPOINT
    other_endpoint = F.when(is_component, HISTORY_ENDPOINT).otherwise(
        COMPONENT_ENDPOINT
    )
    time_bucket = F.floor(F.unix_micros("fetched_at") / to_micros(PAIRING_TOLERANCE))
    return (
        filter_valid_responses(responses)
        .select("response_id", *FETCH_KEY, "fetched_at", "endpoint")
        .withColumns({"missing_endpoint": other_endpoint, "slot": time_bucket})
    )


def _compute_pairing_intervals(responses: DataFrame) -> DataFrame:
    """Return the time intervals the responses can match, reducible to at most two per bucket.

    A time bucket (`slot`) is as wide as the pairing tolerance. A response therefore covers all of
    its own bucket, the previous one from `covered_from`, and the next one up to `covered_until`.
    Matching needs only each bucket's min and max bounds, however often a component is fetched.
    """
    fetched_micros = F.unix_micros("fetched_at")
    tolerance_micros = to_micros(PAIRING_TOLERANCE)
    return responses.withColumn("shift", F.explode(F.lit([-1, 0, 1]))).select(
        *FETCH_KEY,
        F.col("endpoint").alias("missing_endpoint"),
        F.expr("slot + shift AS slot"),
        F.when(F.col("shift") <= 0, fetched_micros - tolerance_micros).alias(
            "covered_from"
        ),
        F.when(F.col("shift") > 0, fetched_micros + tolerance_micros).alias(
            "covered_until"
        ),
    )


def stream_unpaired_fetches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a retry queue of responses that have no match within the pairing tolerance.

    An unmatched response is queued on arrival and removed when its match arrives. A stream-stream
    outer join supports neither step: it waits for the watermark and cannot retract rows.
    """
    root = output or new_scratch_path(spark, "retry-queue")
    queue_table = KeyedTable(
        spark, f"{root}/queue", [*FETCH_KEY, "response_id"], lookup_by=FETCH_KEY
    )
    coverage_table = KeyedTable(
        spark, f"{root}/coverage", [*FETCH_KEY, "missing_endpoint", "slot"]
    )
    responses = _get_pairing_candidates(
        stream_table(spark, data_dir, "detail_responses")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        intervals = _compute_pairing_intervals(batch_df)
        stored_intervals = coverage_table.read_or_empty(
            intervals.schema, keys=intervals
        )
        bound_aggs = (
            F.min("covered_from").alias("covered_from"),
            F.max("covered_until").alias("covered_until"),
        )
        coverage_table.merge(
            intervals.unionByName(stored_intervals)
            .groupBy(*coverage_table.keys)
            .agg(*bound_aggs),
            batch_id,
        )

        queued_df = queue_table.read_or_empty(responses.schema, keys=batch_df)
        candidates = materialize(
            union_all([batch_df, queued_df.withColumn(DELETED, F.lit(True))])
        )
        coverage_df = coverage_table.rows_for(candidates)
        fetched_micros = "unix_micros(fetched_at)"
        is_matched = f"({fetched_micros} >= covered_from OR {fetched_micros} <= covered_until) IS TRUE"
        # Delete queued responses that now have a match, and insert new responses that have none.
        changes = (
            lookup(
                candidates.fillna({DELETED: False}), coverage_df, coverage_table.keys
            )
            .filter(F.col(DELETED) == F.expr(is_matched))
            .select(*responses.columns, DELETED)
        )
        queue_table.merge(changes.distinct(), batch_id)
        discard(batch_df, candidates)

    process_available_batches(responses, root, process_batch)
    return queue_table.read_or_empty(responses.schema).drop("endpoint", "slot")

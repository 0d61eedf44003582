"""Refresh planning: select the detail documents to refetch and derive the resulting changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.functions.names import file_component_id, file_stem, rank_in
from partlife.functions.usage import extract_distance
from partlife.operators.keyed import first_per_key, lookup, union_all
from partlife.plans.lists import get_listings
from partlife.service import (
    ACTIVE_SUFFIX,
    COMPONENT_ENDPOINT,
    FEEDS,
    HISTORY_ENDPOINT,
    INSTALLED,
    NOT_INSTALLED,
    RETIRED,
    RETIRED_SUFFIX,
)
from partlife.sources.responses import (
    filter_valid_responses,
    is_feed_delivered,
    with_document,
)
from partlife.storage.keyed_table import DELETED

FETCH_KEY = ("run_id", "component_id")

# The order in which a sync processes the feeds. The last listing for a file takes precedence.
_REFRESH_ORDER = (RETIRED, INSTALLED, NOT_INSTALLED)


def check_run_completeness(requests: DataFrame) -> DataFrame:
    """Check that each sync run received all four feeds. Requests logged twice are counted once."""
    is_delivered = is_feed_delivered()
    missing_feeds = F.array_compact(
        F.array(
            *(
                F.when(~F.bool_or(is_delivered & (F.col("feed") == feed)), feed)
                for feed in sorted(FEEDS)
            )
        )
    )
    runs = requests.groupBy("run_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("requested_at").alias("started_at"),
        missing_feeds.alias("missing"),
        F.count_distinct(F.when(~is_delivered, F.col("request_id"))).alias(
            "failed_requests"
        ),
    )
    return runs.selectExpr(
        "run_id",
        "user_id",
        "started_at",
        f"{len(FEEDS)} - size(missing) AS feeds_landed",
        "array_join(missing, ',') AS missing_feeds",
        "size(missing) = 0 AS is_complete",
        "failed_requests",
    )


def resolve_target_files(
    component_list: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the last listing per file `stem`, with its `target_file` and obsolete `other_file`."""
    listings = get_listings(component_list).withColumn("stem", file_stem("id", "type"))
    last_listings = first_per_key(
        listings,
        [*within, "stem"],
        rank_in("feed", _REFRESH_ORDER).desc(),
        F.desc("list_pos"),
    )
    active_file, retired_file = (
        F.concat("stem", F.lit(suffix)) for suffix in (ACTIVE_SUFFIX, RETIRED_SUFFIX)
    )
    is_retired = F.col("feed") == RETIRED
    return last_listings.withColumnRenamed("id", "component_id").withColumns(
        {
            "target_file": F.when(is_retired, retired_file).otherwise(active_file),
            "other_file": F.when(is_retired, active_file).otherwise(retired_file),
        }
    )


def _extract_file_stem(suffix: str) -> Column:
    name = F.col("file_name")
    return F.when(name.endswith(suffix), F.left(name, F.length(name) - len(suffix)))


def plan_refresh(
    component_list: DataFrame, details: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Determine the refresh `action` for each listed component based on the stored files.

    Retired components no longer change, so those already stored as retired are skipped. All others
    are fetched: `update` overwrites the existing file, `retire` and `reactivate` replace the file
    for the opposite state (the `superseded_file`), and `insert` creates a new file. The `within`
    columns must exist in both inputs and partition them into independently planned stores.
    """
    # A component type can itself end in the retired marker, so parse each name with both suffixes.
    stems = F.array(
        _extract_file_stem(ACTIVE_SUFFIX), _extract_file_stem(RETIRED_SUFFIX)
    )
    stored_stems = (
        details.select(*within, F.posexplode(stems).alias("suffix", "stem"))
        .filter("stem IS NOT NULL")
        .groupBy(*within, "stem")
        .agg(
            F.expr("bool_or(suffix = 0) AS has_active"),
            F.expr("bool_or(suffix = 1) AS has_retired"),
        )
    )
    is_retired = F.col("feed") == RETIRED
    has_target = F.when(is_retired, F.col("has_retired")).otherwise(F.col("has_active"))
    has_other = F.when(is_retired, F.col("has_active")).otherwise(F.col("has_retired"))
    action = (
        F.when(has_target, F.when(is_retired, "skip").otherwise("update"))
        .when(has_other, F.when(is_retired, "retire").otherwise("reactivate"))
        .otherwise("insert")
    )
    return (
        resolve_target_files(component_list, within)
        .join(stored_stems, [*within, "stem"], "left")
        .select(
            *within,
            "stem",
            "component_id",
            "run_id",
            "feed",
            action.alias("action"),
            "target_file",
            F.when(has_other & (action != "skip"), F.col("other_file")).alias(
                "superseded_file"
            ),
        )
    )


def filter_complete_runs(plan: DataFrame, requests: DataFrame) -> DataFrame:
    """Drop plan rows from runs with a missing feed, since their listings may be stale."""
    complete_runs = (
        check_run_completeness(requests).filter("is_complete").select("run_id")
    )
    return lookup(plan, complete_runs, ["run_id"], "semi")


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest valid `record` and `history` responses for each run and component.

    The structs sort by fetch time, so results from multiple batches can be merged with `max`.
    """

    def latest_response(endpoint: str) -> Column:
        response = F.struct("fetched_at", "response_id", "user_id", "body")
        return F.max(F.when(F.col("endpoint") == endpoint, response))

    return (
        filter_valid_responses(responses)
        .groupBy(*FETCH_KEY)
        .agg(
            latest_response(COMPONENT_ENDPOINT).alias("record"),
            latest_response(HISTORY_ENDPOINT).alias("history"),
        )
    )


def filter_complete_pairs(latest_responses: DataFrame) -> DataFrame:
    """Keep and flatten the rows from `get_latest_responses` that have both responses."""
    return latest_responses.filter(
        "record IS NOT NULL AND history IS NOT NULL"
    ).selectExpr(
        *FETCH_KEY,
        "record.response_id AS component_response_id",
        "history.response_id AS history_response_id",
        "greatest(record.fetched_at, history.fetched_at) AS paired_at",
        "record.user_id",
        "record.body AS component_body",
        "history.body AS history_body",
    )


def pair_responses(responses: DataFrame) -> DataFrame:
    """Pair the latest valid endpoint responses per run and component, dropping incomplete pairs."""
    return filter_complete_pairs(get_latest_responses(responses))


def parse_response_pairs(pairs: DataFrame) -> DataFrame:
    """Parse each pair into nested `component` and `installations` columns and drop the bodies."""
    body_columns = ("component_body", "history_body")
    return with_document(pairs, *body_columns).drop(*body_columns)


def document_summary_columns() -> list[Column]:
    """Return a document's summary columns: `name`, `distance` and `installation_count`."""
    return [
        F.col("component.name"),
        extract_distance("component.usage").alias("distance"),
        F.expr(
            "bigint(coalesce(array_size(installations.id), 0)) AS installation_count"
        ),
    ]


def join_fetch_outcomes(plan: DataFrame, pairs: DataFrame) -> DataFrame:
    """Left join the plan to its response pairs. The pair columns are null for failed fetches."""
    # The pairs are already partitioned by the join key, so their bodies are not shuffled again.
    return plan.join(pairs, list(FETCH_KEY), "left")


def refresh_counters() -> list[Column]:
    """Return aggregates for `join_fetch_outcomes`. `updated` counts attempts, so counts overlap."""
    return [
        F.expr("count_if(action != 'skip' AND paired_at IS NOT NULL) AS downloaded"),
        F.expr("count_if(action = 'update') AS updated"),
        F.expr("count_if(action = 'skip') AS skipped"),
        F.expr("count_if(action != 'skip' AND paired_at IS NULL) AS failed"),
        F.expr("count(superseded_file) AS removed_files"),
    ]


def plan_store_changes(outcomes: DataFrame) -> DataFrame:
    """Build the store's upserts and deletes from fetch outcomes with parsed documents.

    A superseded file has a stale state, so it is deleted even if fetching its replacement failed.
    """
    attempted = outcomes.filter("action != 'skip'")
    upserts = attempted.filter("paired_at IS NOT NULL").selectExpr(
        "target_file AS file_name",
        "user_id",
        "paired_at AS saved_at",
        "component",
        "installations",
        "run_id AS fetched_in_run",
        f"false AS {DELETED}",
    )
    deletes = attempted.filter("superseded_file IS NOT NULL").selectExpr(
        "superseded_file AS file_name", f"true AS {DELETED}"
    )
    return union_all([upserts, deletes])


def plan_compaction(component_list: DataFrame, details: DataFrame) -> DataFrame:
    """Return each stored file's compaction `verdict` and the file retained for its component.

    The target file from the component lists takes precedence, then the most recently saved file.
    """
    target_files = resolve_target_files(component_list).selectExpr(
        "target_file AS file_name", "true AS wanted"
    )
    files = details.select(
        "file_name", "saved_at", file_component_id("file_name").alias("component_id")
    )
    sort_order = [F.desc_nulls_last("wanted"), F.desc("saved_at"), "file_name"]
    listed_ids = (
        get_listings(component_list)
        .selectExpr("id AS component_id", "true AS listed")
        .distinct()
    )
    retained_files = (
        first_per_key(
            files.join(target_files.distinct(), "file_name", "left"),
            ["component_id"],
            *sort_order,
        )
        .join(listed_ids, "component_id", "left")
        .selectExpr("component_id", "file_name AS kept_file", "listed")
    )
    file_status = (
        F.when(F.expr("file_name != kept_file"), "superseded")
        .when(F.col("listed"), "current")
        .otherwise("unlisted")
    )
    return lookup(files, retained_files, ["component_id"]).select(
        "file_name", "component_id", file_status.alias("verdict"), "kept_file"
    )

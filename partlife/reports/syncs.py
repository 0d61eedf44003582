"""Reports on sync run health and refresh dry runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.functions.times import days_between
from partlife.functions.usage import extract_distance
from partlife.operators.ordered import running_sum, with_running_aggregates
from partlife.plans import refresh
from partlife.service import RETIRED
from partlife.sources.tables import read_table


def compute_sync_freshness(runs: DataFrame, as_of: Column) -> DataFrame:
    """Compute each account's time since its last complete run and streaks of incomplete runs."""
    # Each `era` groups a complete run with the failures after it. Era 0 precedes the first success.
    numbered_runs = with_running_aggregates(
        runs.select("user_id", "started_at", "run_id", "is_complete"),
        ["user_id"],
        ["started_at", "run_id"],
        {"era": running_sum(F.col("is_complete").cast("int"))},
    )
    streaks = numbered_runs.groupBy("user_id", "era").agg(
        F.count("*").alias("runs"),
        F.expr("count_if(NOT is_complete) AS failures"),
        F.expr("max(IF(is_complete, started_at, NULL)) AS complete_at"),
    )
    account_stats = streaks.groupBy("user_id").agg(
        F.sum("runs").alias("runs"),
        F.max("era").alias("complete_runs"),
        F.max("complete_at").alias("last_complete_at"),
        F.max_by("failures", "era").alias("runs_since"),
        F.max("failures").alias("longest_failure_streak"),
    )
    return account_stats.withColumn("age_days", days_between("last_complete_at", as_of))


def find_stale_retired_details(
    component_list: DataFrame, details: DataFrame
) -> DataFrame:
    """Find retired detail files that differ from their listing, with the mismatched `fields`."""
    compared_fields = F.struct(
        "name", "retired_at", extract_distance("usage").alias("distance")
    )
    listed = (
        refresh.resolve_target_files(component_list)
        .filter(F.col("feed") == RETIRED)
        .select(
            F.col("target_file").alias("file_name"),
            "component_id",
            compared_fields.alias("listed"),
        )
    )
    documents = details.select("file_name", "saved_at", "component.*")
    stored = documents.select("file_name", "saved_at", compared_fields.alias("stored"))
    mismatched_fields = (
        F.when(F.expr(f"NOT listed.{name} <=> stored.{name}"), name)
        for name in ("name", "retired_at", "distance")
    )
    return (
        listed.join(stored, "file_name")
        .filter("listed != stored")
        .withColumn("fields", F.concat_ws(",", *mismatched_fields))
        .drop("listed", "stored")
    )


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each sync run fetched all four lists, which is required to refresh details."""
    return refresh.check_run_completeness(read_table(spark, data_dir, "feed_requests"))


def refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listed component's document as skipped, retired, reactivated, updated or new."""
    return refresh.plan_refresh(
        read_table(spark, data_dir, "component_list"),
        read_table(spark, data_dir, "component_details"),
    )


def refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the update job's counters for each complete run, without modifying the store."""
    requests = read_table(spark, data_dir, "feed_requests")
    plan = refresh.filter_complete_runs(refresh_plan(spark, data_dir), requests)
    response_pairs = refresh.pair_responses(
        read_table(spark, data_dir, "detail_responses")
    )
    return (
        refresh.join_fetch_outcomes(plan, response_pairs)
        .groupBy("run_id")
        .agg(*refresh.refresh_counters())
    )


def outdated_retired_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored retired documents that no longer match their listing.

    A refresh always skips these documents, so they miss later edits, as well as a reactivation and
    second retirement between two syncs. Deleting the file makes the next refresh fetch it again.
    """
    return find_stale_retired_details(
        read_table(spark, data_dir, "component_list"),
        read_table(spark, data_dir, "component_details"),
    )


def account_sync_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's data freshness as of the latest request in the log."""
    requests = read_table(spark, data_dir, "feed_requests")
    latest_request_at = requests.agg(F.max("requested_at")).scalar()
    return compute_sync_freshness(
        refresh.check_run_completeness(requests), latest_request_at
    )

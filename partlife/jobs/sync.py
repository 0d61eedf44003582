"""Sync job that merges fetched detail documents into the detail store."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from partlife.operators.sieve import prefilter_by_keys
from partlife.plans import refresh
from partlife.service import INSTALLED, NOT_INSTALLED, RETIRED
from partlife.session import use_zstd_compression, run_concurrently
from partlife.sources.backups import filter_by_feeds
from partlife.sources.tables import read_table
from partlife.storage.keyed_table import KeyedTable
from partlife.storage.releases import publish_table
from partlife.storage.scratch import (
    materialize,
    materialize_with_metric,
    new_scratch_path,
)

log = logging.getLogger(__name__)

# Commit in batches so an interrupted refresh does not lose all its progress. Retired components
# go first because a restart can skip them.
COMMIT_BATCHES = ((RETIRED,), (INSTALLED, NOT_INSTALLED))


def detail_store(spark: SparkSession, root: str | None) -> KeyedTable:
    """Return the detail store under `root`, or a new one in a scratch directory if unset.

    The schema is that of `component_details` plus `fetched_in_run`, which identifies the sync run
    that fetched the document and is null for imported documents.
    """
    return KeyedTable(
        spark, root or new_scratch_path(spark, "details"), ["file_name"], in_bulk=True
    )


def stored_documents(store: KeyedTable, data_dir: str) -> DataFrame:
    """Read the store, falling back to the raw `component_details` if it does not exist yet."""
    if store.exists():
        return store.read()
    details = read_table(store.spark, data_dir, "component_details", missing_ok=True)
    return details.withColumn("fetched_in_run", F.lit(None).cast("bigint"))


def create_store(store: KeyedTable, data_dir: str) -> None:
    """Initialize the store from the raw `component_details` if it does not exist yet."""
    if not store.exists():
        with use_zstd_compression(store.spark):
            store.replace(stored_documents(store, data_dir))


def prepare_refresh(
    store: KeyedTable, data_dir: str
) -> tuple[DataFrame, dict[str, int]]:
    """Create the store if needed and return the refresh outcomes and counters."""
    read = partial(read_table, store.spark, data_dir)
    documents = stored_documents(store, data_dir)

    def compute_outcomes() -> tuple[DataFrame, Row]:
        plan = refresh.plan_refresh(read("component_list", missing_ok=True), documents)
        eligible = materialize(
            refresh.filter_complete_runs(plan, read("feed_requests"))
        )
        to_fetch = eligible.filter("action != 'skip'")
        responses = prefilter_by_keys(
            read("detail_responses"), to_fetch, refresh.FETCH_KEY
        )
        fetched = refresh.parse_response_pairs(refresh.pair_responses(responses))
        counters = F.struct(*refresh.refresh_counters())
        return materialize_with_metric(
            refresh.join_fetch_outcomes(eligible, fetched), counters
        )

    init_store = partial(create_store, store, data_dir)
    _, (outcomes, counters) = run_concurrently(
        store.spark, init_store, compute_outcomes
    )
    return outcomes, counters.asDict()


def commit_batch(store: KeyedTable, outcomes: DataFrame) -> None:
    """Merge the changes for one batch of refresh outcomes into the store.

    Inserting a new file and deleting the one it supersedes are committed atomically. Otherwise a
    restart could find the retired file, skip the component, and never delete the active file.
    """
    store.merge(refresh.plan_store_changes(outcomes))


def sync(store: KeyedTable, data_dir: str) -> dict[str, int]:
    """Refresh the store, then log and return the counters.

    Idempotent: rerunning after a successful or interrupted run produces the same documents.
    """
    with use_zstd_compression(store.spark):
        outcomes, counters = prepare_refresh(store, data_dir)
        for feeds in COMMIT_BATCHES:
            commit_batch(store, filter_by_feeds(outcomes, feeds))
    log.info(
        "Refreshed details: %s",
        ", ".join(f"{n} {name}" for name, n in counters.items()),
    )
    return counters


def list_store(store: KeyedTable) -> DataFrame:
    """Return one row per stored file, with `origin` indicating whether a sync wrote it."""
    origin = F.expr("IF(fetched_in_run IS NULL, 'kept', 'fetched') AS origin")
    listing = store.read().select(
        "file_name", origin, *refresh.document_summary_columns()
    )
    return listing.withColumnRenamed("name", "component_name")


def sync_details(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the detail store under `output` and return the resulting file listing."""
    store = detail_store(spark, output)
    sync(store, data_dir)
    return list_store(store)


def pair_detail_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and summarize a nested document for each fetch where both requests succeeded."""
    pairs = refresh.pair_responses(read_table(spark, data_dir, "detail_responses"))
    documents = publish_table(
        refresh.parse_response_pairs(pairs), "detail_documents", output
    )
    return documents.select(
        *refresh.FETCH_KEY,
        "component_response_id",
        "history_response_id",
        "paired_at",
        *refresh.document_summary_columns(),
    )

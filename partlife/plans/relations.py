"""Build and register the eight user-facing relations."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.operators.open_columns import widen
from partlife.plans.normalize import BASE_TABLES, drop_source_column
from partlife.plans.screening import ScreenedSnapshot
from partlife.plans.summary import (
    LIFETIMES,
    SUMMARY,
    sort_lifetimes,
    analyze_lifetimes,
    summarize,
    build_summary_view,
)
from partlife.session import run_concurrently
from partlife.sources.tables import Snapshot

RELATIONS = (*BASE_TABLES, SUMMARY, LIFETIMES)


def as_relations(
    tables: Mapping[str, DataFrame], lifetimes: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the relations from the base tables, keyed by name. Reuse `lifetimes` if provided."""
    summary = summarize(tables)
    if lifetimes is None:
        lifetimes = analyze_lifetimes(summary)
    return {
        **{name: drop_source_column(tables[name]) for name in BASE_TABLES},
        SUMMARY: build_summary_view(summary),
        LIFETIMES: sort_lifetimes(lifetimes),
    }


def build_base_tables(
    snapshot: Snapshot, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> dict[str, DataFrame]:
    """Build the six base tables by name. Pass `widen` as `transform` to expand dynamic columns."""
    screened_snapshot = ScreenedSnapshot(snapshot)

    def build_table(name: str) -> DataFrame:
        return transform(screened_snapshot.base_table(name))

    tables = run_concurrently(
        snapshot.spark, *(partial(build_table, name) for name in BASE_TABLES)
    )
    return dict(zip(BASE_TABLES, tables))


def derive_relations(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Compute a snapshot's relations on demand, keyed by name, without publishing them."""
    return as_relations(build_base_tables(snapshot, widen))


def list_relation_names(spark: SparkSession) -> DataFrame:
    """Return one row per `relation` so that reports also include empty relations."""
    return spark.range(1).select(F.explode(F.lit(list(RELATIONS))).alias("relation"))


def register_views(relations: Mapping[str, DataFrame]) -> None:
    """Create or replace a temporary view for each relation, for use in `spark.sql`."""
    for name, df in relations.items():
        df.createOrReplaceTempView(name)

"""Facet counts and pagination for browsing a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlife.functions import ColumnOrName
from partlife.operators.ordered import running_row_number, with_running_aggregates


def count_facets(
    df: DataFrame, facets: Sequence[str], aggregates: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count rows per value of each facet column in one pass, ranked by descending count.

    `aggregates` maps output column names to additional aggregates to compute for each value.
    """
    facet_values = F.create_map(
        *(expr for name in facets for expr in (F.lit(name), F.col(name).cast("string")))
    )
    counts = (
        df.select("*", F.explode(facet_values).alias("facet", "facet_value"))
        .groupBy("facet", "facet_value")
        .agg(
            F.count("*").alias("row_count"),
            *(aggregate.alias(name) for name, aggregate in (aggregates or {}).items()),
        )
    )
    order_by = [F.desc("row_count"), F.asc_nulls_last("facet_value")]
    return with_running_aggregates(
        counts, ["facet"], order_by, {"facet_rank": running_row_number()}
    )


def paginate(
    df: DataFrame, order_by: Sequence[ColumnOrName], page_size: int
) -> DataFrame:
    """Add 1-based `row_no` and `page_no` columns. `order_by` must have no ties."""
    numbered = with_running_aggregates(
        df, [], order_by, {"row_no": running_row_number()}
    )
    return numbered.withColumn("page_no", F.expr(f"(row_no - 1) DIV {page_size:d} + 1"))

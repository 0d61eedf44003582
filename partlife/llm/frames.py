"""DataFrame helpers shared by the operators in this package."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partlife.operators.keyed import lookup
from partlife.storage.scratch import materialize
from partlife.storage.shipping import ship_library

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_python_tasks(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size unless already configured.

    A batch of long texts is held in memory several times over, in Python and in the JVM.
    """
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "6m")


def make_arrow_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap `function` in a UDF that executors evaluate on Arrow batches.

    The UDF is marked nondeterministic only to stop Catalyst from inlining it into a downstream
    filter, which would evaluate it twice.
    """
    prepare_python_tasks(spark)

    def evaluate(values: pa.Array) -> pa.Array:
        return function(values)

    return F.arrow_udf(evaluate, return_type).asNondeterministic()


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Add the given struct fields as columns, replacing any existing columns of the same name."""
    temp_col = field_names[0]
    fields = {name: F.col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(fields)


def excerpt(text: Column, seed: Column, length: int | None) -> Column:
    """Return up to `length` characters starting at an offset derived from the integer `seed`.

    If `length` is None, return the whole text.
    """
    if length is None:
        return text
    n_offsets = F.greatest(F.length(text) - length, F.lit(0)) + 1
    return F.substring(text, F.pmod(seed, n_offsets).cast("int") + 1, F.lit(length))


def bounded_sample(
    df: DataFrame, sample_hash: Column, size: int, *strata: str
) -> DataFrame:
    """Return up to `size` rows per stratum, taking those with the smallest 64-bit `sample_hash`.

    Rows with equal hashes are deduplicated. A histogram of the hashes determines the cutoff, so
    little more than the sample itself is shuffled. Only the bucket containing the cutoff is ranked
    as a single window partition, and it holds about `size` / 12 rows.
    """
    bucketed = df.select(
        F.struct(F.lit(0), *strata).alias("stratum"),
        F.shiftrightunsigned(sample_hash, 1).alias("draw"),
        F.struct("*").alias("row"),
    ).withColumn("cell", F.floor(8 * F.log2(F.col("draw") + 1.0)))
    bucket_keys = ["stratum", "cell"]
    histogram = bucketed.groupBy(*bucket_keys).agg(
        F.count_distinct("draw").alias("count")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("stratum").orderBy("cell")
    ) - F.col("count")
    selected_buckets = materialize(
        histogram.withColumn("before", preceding_count).filter(F.col("before") < size)
    )
    candidates = lookup(
        bucketed, selected_buckets, bucket_keys, "inner"
    ).dropDuplicates(["stratum", "draw"])
    # When a whole bucket fits in the sample, each of its rows gets its own window partition.
    salt = F.when(F.col("before") + F.col("count") <= size, F.col("draw"))
    rank_window = Window.partitionBy(*bucket_keys, salt).orderBy("draw")
    rank = F.col("before") + F.row_number().over(rank_window)
    return (
        candidates.withColumn("rank", rank)
        .filter(F.col("rank") <= size)
        .select("row.*")
    )

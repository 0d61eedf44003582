"""Classification of component types from free-text names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.models.features import assign_split, words
from partlife.operators.keyed import lookup
from partlife.plans.lists import get_listed_components
from partlife.sources.tables import read_table
from partlife.storage.scratch import materialize


def _explode_name_features() -> Column:
    """Explode a name into one row per feature (`clue`): unigrams, bigrams and the full name."""
    unigrams = words("name")
    bigrams = F.regexp_extract_all(
        F.array_join(unigrams, " "), F.lit("(?<![^ ])(?=([^ ]+ [^ ]+))"), 1
    )
    full_name = F.array(F.concat(F.lit("="), "name"))
    return F.explode(F.array_distinct(F.concat(unigrams, bigrams, full_name))).alias(
        "clue"
    )


def fit_type_votes(examples: DataFrame) -> DataFrame:
    """Fit a `vote` weight for each co-occurring feature and type, from rows of `name` and `type`.

    A vote is the smoothed fraction of the feature's rows that have the type. The model is stored
    as a table, so it scales to any vocabulary size.
    """
    counts = materialize(
        examples.groupBy("name", "type")
        .count()
        .select(_explode_name_features(), "type", "count")
        .groupBy("clue", "type")
        .agg(F.sum("count").alias("rows"))
    )
    # Add one to the denominator so that rare features carry less weight than frequent ones.
    totals = counts.groupBy("clue").agg((F.sum("rows") + 1).alias("total"))
    votes = lookup(counts, totals, ["clue"], "inner")
    return materialize(votes.selectExpr("clue", "type", "rows / total AS vote"))


def predict_types(names: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the highest-scoring type (`elected`) for each `name` that has a known feature."""
    return (
        names.select("name")
        .distinct()
        .select("name", _explode_name_features())
        .join(votes, "clue")
        .groupBy("name", "type")
        # Round to nine decimals so that floating-point summation order cannot break a tie.
        .agg(F.round(F.sum("vote"), 9).alias("votes"))
        .groupBy("name")
        .agg(F.expr("min_by(type, struct(-votes, type)) AS elected"))
    )


def infer_component_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each component's type from its name, to impute missing types and spot mislabels."""
    components = materialize(
        get_listed_components(read_table(spark, data_dir, "component_list"))
        .filter("name IS NOT NULL")
        .withColumn("split", assign_split("id", F.isnotnull("type")))
        .selectExpr("id AS component_id", "split", "type", "name")
    )
    train = components.filter("split = 'train'")
    most_common_type = (
        train.groupBy("type").count().agg(F.expr("min_by(type, struct(-count, type))"))
    )
    return (
        lookup(components, predict_types(components, fit_type_votes(train)), ["name"])
        .withColumn("predicted_type", F.coalesce("elected", most_common_type.scalar()))
        .drop("name", "elected")
    )

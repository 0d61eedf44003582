"""Grouping free-text component names into products.

Names are usually a make and a model followed by arbitrary text: a size, the part type in some
language, or a comment. Word roles are inferred from their positions, without predefined word lists.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.models.features import words
from partlife.operators.keyed import lookup
from partlife.operators.spelling import find_spelling_corrections
from partlife.plans.lists import is_retired, get_listed_components
from partlife.sources.tables import read_table
from partlife.storage.scratch import materialize

# Names usually start with a make and a model, so words after the first two may be descriptors.
_LEADING_WORDS = 2
# A descriptor must follow the leading words in at least this fraction of its occurrences.
_MIN_TRAILING_SHARE = 0.05
# Numbers used by fewer components are classified by digit pattern, e.g. 12s with 10s and 11s.
_MIN_USES_OF_NUMBER = 3
# Shorter words that differ by a letter, such as XT and XTR, are different models and not typos.
_MIN_CORRECTION_LENGTH = 4
# A part type with less than this fraction of a model's components is treated as mislabelled.
_MIN_PART_SHARE = 0.1


def _is_descriptor() -> Column:
    """Return an aggregate testing whether a word often follows the name prefix, and several."""
    prefix_hash = F.expr(
        f"IF(place >= {_LEADING_WORDS}, xxhash64(slice(words, 1, {_LEADING_WORDS})), NULL)"
    )
    is_often_trailing = F.count(prefix_hash) >= _MIN_TRAILING_SHARE * F.count("*")
    return (is_often_trailing & (F.min(prefix_hash) != F.max(prefix_hash))).eqNullSafe(
        True
    )


def _classify_words(names: DataFrame) -> DataFrame:
    """Flag each word (`text`) as a descriptor (`describes`, e.g. "rear") or a make (`is_make`)."""
    tokens = names.select("*", F.posexplode("words").alias("place", "text"))
    spellings = tokens.groupBy("text").agg(F.sum("uses").alias("uses"))
    # Correct typos first: they are too rare to classify and must not be treated as separate models.
    spellings = materialize(
        lookup(spellings, _find_safe_corrections(spellings), ["text"]).selectExpr(
            "text", "coalesce(correction, text) AS word"
        )
    )
    occurrences = materialize(
        lookup(tokens.drop("words"), spellings, ["text"])
        .groupBy("name", "uses")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
                "words"
            )
        )
    )
    occurrences = occurrences.select(
        "*", F.posexplode("words").alias("place", "word")
    ).withColumn("form", F.regexp_replace("word", r"\p{N}", "9"))
    patterns = occurrences.groupBy("form").agg(_is_descriptor().alias("form_describes"))
    roles = occurrences.groupBy("word", "form").agg(
        F.sum("uses").alias("uses"),
        _is_descriptor().alias("describes"),
        F.expr("count(*) > 1 AND count_if(place = 0) > count(*) / 2 AS is_make"),
    )
    roles = lookup(roles, patterns, ["form"]).selectExpr(
        "word",
        f"describes OR (uses < {_MIN_USES_OF_NUMBER} AND form_describes) AS describes",
        "is_make",
    )
    return lookup(spellings, roles, ["word"]).drop("word")


def _find_safe_corrections(texts: DataFrame) -> DataFrame:
    """Return the spelling corrections that leave numbers and short words unchanged."""
    digits, corrected_digits = (
        F.regexp_replace(c, r"\P{N}", "") for c in ("text", "correction")
    )
    changed_words = F.array_except(F.split("correction", " "), F.split("text", " "))
    has_long_word = F.exists(
        changed_words, lambda word: F.length(word) >= _MIN_CORRECTION_LENGTH
    )
    return find_spelling_corrections(texts).filter(
        (digits == corrected_digits) & has_long_word
    )


def extract_product_stems(names: DataFrame) -> DataFrame:
    """Extract the make and model as (`name`, `stem`) from distinct `name`s with their `uses`.

    The stem is the name without sizes, counters such as "#2" or descriptors, and with typos
    corrected. Names with no remaining words, such as "Chain 11s", are omitted.
    """
    names = materialize(
        names.withColumn("words", words(F.regexp_replace("name", r"#\d+", "")))
    )
    tokens = names.select("name", "uses", F.posexplode("words").alias("place", "text"))
    # A word before the make, as in "New Acme Swift", is not part of the stem.
    stem_expr = (
        "array_join(slice(kept.text, IF(get(kept, 1).is_make, 2, 1), size(kept)), ' ')"
    )
    stems = materialize(
        lookup(tokens, _classify_words(names), ["text"])
        .filter("NOT describes")
        .groupBy("name", "uses")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "text", "is_make"))).alias(
                "kept"
            )
        )
        .selectExpr("name", "uses", f"{stem_expr} AS text")
    )
    stem_corrections = _find_safe_corrections(
        stems.groupBy("text").agg(F.sum("uses").alias("uses"))
    )
    return lookup(stems, stem_corrections, ["text"]).selectExpr(
        "name", "coalesce(correction, text) AS stem"
    )


def assign_products(components: DataFrame) -> DataFrame:
    """Add `product` to a materialized DataFrame with `name` and `type` columns.

    A product is a stem plus a part, which is the lower-cased type without "front" or "rear". So
    "Kette", "Chaîne" and "Chain 11s" all map to "unbranded chain". If the stem includes a model, a
    missing or rare part is replaced with that model's most common one.
    """
    stems = extract_product_stems(
        components.groupBy("name").agg(F.count("*").alias("uses"))
    )
    part = F.array_join(F.array_except(words("type"), F.lit(["front", "rear"])), " ")
    stemmed = materialize(lookup(components, stems, ["name"]).withColumn("part", part))

    part_counts = (
        stemmed.filter(F.col("stem").contains(" ")).groupBy("stem", "part").count()
    )
    model_stats = part_counts.groupBy("stem").agg(
        F.sum("count").alias("total"),
        F.expr("max_by(part, struct(part IS NOT NULL, count, part)) AS usual_part"),
    )
    part_corrections = (
        lookup(part_counts, model_stats, ["stem"])
        .filter(f"part IS NULL OR count < {_MIN_PART_SHARE} * total")
        .select("stem", "part", "usual_part")
    )
    product = F.expr(
        "concat_ws(' ', coalesce(stem, 'unbranded'), coalesce(usual_part, part))"
    )
    return lookup(stemmed, part_corrections, ["stem", "part"]).select(
        *components.columns, product.alias("product")
    )


def product_catalog_from_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every name in use to a product, with that product's lifetime across all accounts.

    Returns one row per `name` and `product`, with its number of `components`. Columns prefixed
    with `product_` are aggregated over all of the product's names.
    """
    life_km = F.when(is_retired() & (F.col("km") > 0), F.col("km"))
    components = materialize(
        get_listed_components(read_table(spark, data_dir, "component_list"))
        .filter("name IS NOT NULL")
        .select("name", "type", "user_id", life_km.alias("life_km"))
    )
    assigned = materialize(assign_products(components))
    product_stats = assigned.groupBy("product").agg(
        F.count("*").alias("product_components"),
        F.count_distinct("user_id").alias("product_accounts"),
        F.count("life_km").alias("product_retired"),
        F.avg("life_km").alias("product_mean_km"),
    )
    name_counts = assigned.groupBy("name", "product").agg(
        F.count("*").alias("components")
    )
    return lookup(name_counts, product_stats, ["product"])

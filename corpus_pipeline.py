"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Its
result is materialized as Parquet, so losing an executor recomputes at most part of one stage.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.llm import jaccard, language, packing, pii, quality, queries, secrets
from partlife.operators.keyed import with_column_once
from partlife.storage.scratch import discard, materialize

log = logging.getLogger(__name__)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using those labelled good as the target.

    Without labels, nothing is dropped. Null or empty text gets a neutral weight of 1, and long text
    is scored without truncation. Duplicate rows are kept or dropped together. Other columns are
    preserved regardless of name, and empty input gives empty output.
    """
    return quality.filter_selected(docs, queries.read(spark, sf_dir, "labels"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a rejected language or no letters, and fill in null `lang` values.

    If no document has a `lang` to train on, all are kept and a warning is logged. Long text is
    classified without truncation. Duplicate rows are kept or dropped together. Other columns are
    preserved regardless of name, and empty input gives empty output.
    """
    model = language.train_language_model(docs)
    if not model.languages:
        log.warning(
            "No document has a language to learn from, so none is dropped for its language"
        )
        return docs
    predictions = language.identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    row_with_lang = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return (
        predictions.filter("accepted")
        .select(row_with_lang.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Text without words is never a duplicate.

    Long text is compared without truncation, and identical rows with words are reduced to one.
    Other columns are preserved regardless of name, and empty input gives empty output.
    """
    return jaccard.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with placeholders such as <EMAIL>, and recompute `n_chars`.

    All rows are kept, including duplicates. Null text stays null, and long text is not truncated.
    Other columns are preserved regardless of name, and empty input gives empty output.
    """
    # Redact credentials first: digits inside one could match as a card number and split it.
    without_secrets = with_column_once(
        docs, "text", secrets.redact_secrets(F.col("text"))
    )
    redacted = pii.redact_personal_data(without_secrets, pii.bootstrap_tagger(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in a sequence.

    Null or empty text yields only the end token, long text is split into several pieces, and
    duplicate rows are each packed. Other columns are dropped, and empty input gives empty output.
    Use `packing.assemble_sequences` to concatenate the pieces.
    """
    return packing.pack_pieces(queries.token_pieces(docs))


STAGES = [
    ("quality", keep_good_text),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table under `sf_dir`.

    Each stage's output is deleted once the next is materialized, so at most two copies of the
    corpus exist.
    """
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        discard(previous_docs)
    return docs

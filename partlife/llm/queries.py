"""Queries that apply each operator to a full table under `data_dir` and return flat columns.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding), each a Parquet file or directory
named `<name>.parquet`.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partlife.llm import (
    approximate_search,
    bpe,
    decontamination,
    exact_search,
    jaccard,
    language,
    licenses,
    packing,
    pii,
    quality,
    secrets,
    whitening,
)
from partlife.llm.vector_pages import filter_valid_vectors
from partlife.storage.scratch import materialize, new_scratch_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def exact_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner products for every 50th vector, quantized as floor(256 * x)."""
    vectors = filter_valid_vectors(read(spark, data_dir, "embeddings")).withColumn(
        "embedding", F.expr("transform(embedding, x -> floor(256 * double(x)))")
    )
    index = exact_search.build_index(vectors)
    return exact_search.search(index, vectors.filter("vec_id % 50 = 0"), k=5)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, license sentence ids and count of unknown sentences."""
    return licenses.scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        F.array_join("sentence_ids", ",").alias("sentence_ids"),
        F.size(
            F.filter(
                "sentence_ids", lambda sentence_id: sentence_id == licenses.UNKNOWN
            )
        ).alias("n_unknown"),
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    return jaccard.similarity_classes(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within 2048-token training sequences."""
    return packing_plan(read(spark, data_dir, "documents"))


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `documents`, replacing each piece's token ids with a checksum."""
    return packing.pack_pieces(token_pieces(documents, tokenizer_dir).drop("ids"))


def token_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return pieces of at most 2048 tokens, each with its `ids` and their checksum `ids_crc32`."""
    pieces = packing.tokenize_into_pieces(
        documents, _get_tokenizer_path("word_bpe_49k", tokenizer_dir)
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and selection flag, targeting text labelled good."""
    return quality.resample(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 10 approximate nearest neighbours by Euclidean distance for every 100th vector."""
    vectors = read(spark, data_dir, "embeddings")
    index = approximate_search.build_index(vectors)
    return approximate_search.search(index, vectors.filter("vec_id % 100 = 0"), k=10)


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strict match counts and digest, and all strict and predicted spans."""
    documents = read(spark, data_dir, "documents")
    tagger = pii.bootstrap_tagger(documents, steps=1200, addresses=True, units=14)
    scanned = pii.find_personal_data(documents, tagger)
    strict_spans = F.filter("spans", lambda span: span.is_strict)
    return scanned.select(
        "doc_id", *_build_span_report_columns(F.col("spans"), strict_spans, pii.KINDS)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer_path = _get_tokenizer_path("byte_bpe_50k", tokenizer_dir)
    return bpe.round_trip(
        read(spark, data_dir, "documents"), tokenizer_path
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def secret_scan(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return each document's core-rule finding counts and digest, and the spans from all rules.

    Without `ledger_dir`, a new temporary ledger is used, so every document is scanned.
    """
    ledger_dir = ledger_dir or new_scratch_path(spark, "ledger")
    scanned = secrets.scan_history(read(spark, data_dir, "documents"), ledger_dir)
    kinds = [rule.kind for rule in secrets.CORE_RULES]
    core_findings = F.filter("findings", lambda finding: finding.kind.isin(kinds))
    return scanned.select(
        "doc_id", *_build_span_report_columns(F.col("findings"), core_findings, kinds)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are `held_out` from training."""
    held_out = F.expr("crc32(string(doc_id)) % 3 = 1")
    documents = read(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language.train_language_model(documents.filter("NOT held_out"))
    predictions = language.identify_languages(documents, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    contamination = decontamination.find_contamination(
        read(spark, data_dir, "documents").select("doc_id", "text"),
        read(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's top 8 whitened components, one per row, with fit statistics.

    Entries are quantized as floor(1024 * x) plus an offset, so they are integers with exact sums.
    `deviation` is the squared distance from the mean times n^2, or null if that overflows 64 bits.
    """
    quantized = F.expr("transform(embedding, c -> floor(1024 * double(c)) + 100000)")
    vectors = filter_valid_vectors(read(spark, data_dir, "embeddings"))
    vectors = materialize(vectors.withColumn("embedding", quantized))
    model = whitening.fit_whitening(vectors, components=8)
    whitened = whitening.whiten(vectors, model)
    count = F.lit(model.count).cast("long")
    sums = F.lit(model.sums).cast("array<long>")
    centred = F.zip_with(
        "embedding", sums, lambda x, total: count * F.zeroifnull(x) - total
    )
    deviation = F.aggregate(
        centred,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    rows = whitened.select("vec_id", deviation.alias("deviation"), "whitened")
    return rows.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("pos")]
        .alias("explained"),
        F.lit(whitening.identity_error(whitened)).alias("identity_error"),
    )


def _get_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], f"{name}.json")


def _build_span_report_columns(
    all_spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(all_spans).alias("spans"),
    ]

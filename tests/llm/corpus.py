"""Small synthetic corpora for tests."""

import random
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING_NAMES = (
    "ids",
    "decoded",
    "spans",
    "findings",
    "path",
    "blob",
    "rules",
    "digest",
    "block",
    "size",
    "label",
    "group",
    "score",
    "lang_pred",
    "accepted",
    "rank",
    "draw",
    "passage",
    "row",
    "log_weight",
    "sampling_key",
    "is_good",
    "piece",
    "length",
    "shard",
    "offset",
    "licenses",
    "sentence_ids",
)


def generate_text(num_words: int, seed: int = 0, letters: str = "aeinorst") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12345 !!!",
    "Ünï çóde   漢字かな 🚲🚲\0 ΟΔΟΣ İ\x1c\x85 it's  <|endoftext|>.\nNext\n\n end ",
    "z" * 30_000,
    generate_text(30_000),
    generate_text(40, seed=1),
)


def create_documents_df(
    spark: SparkSession, texts: Sequence[str | None], lang: str | None = None
):
    rows = [(doc_id, text, lang, None, None) for doc_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)


def read_sample_column(
    sample_dir: str, column: str = "text", table_name: str = "documents"
) -> dict:
    """Read a sample table column into a dictionary keyed by the table's first column."""
    arrow_table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist()))


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())

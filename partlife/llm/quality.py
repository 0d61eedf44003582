"""Quality filtering by importance resampling (Xie et al., 2023).

Two generative models over hashed n-grams are fitted, one to target text and one to the whole raw
corpus. A document's importance weight is the ratio of its probabilities under the two. Adding
Gumbel noise to the log weights and keeping the top k samples k documents without replacement.

The features are unigrams and bigrams of words and word shapes. Shapes have low cardinality, so they
capture all-caps text, symbol noise and repetition even for words absent from the target text.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlife.llm.arrays import Words, iter_chunks, extend_hashes, mix64, segment_sums
from partlife.llm.frames import make_arrow_udf, bounded_sample, prepare_python_tasks
from partlife.operators.keyed import lookup
from partlife.operators.ordered import running_row_number, with_running_aggregates
from partlife.storage.scratch import materialize

_CHUNK_BYTES = 2**19
_THRESHOLDS_PER_UNIT = 50
# Additive smoothing for every bucket of both models, applied after scaling to the target's size.
# A smaller value would penalize clean documents outside the target just for their rare words.
_PSEUDO_COUNT = 32

# Character class per byte: one for lowercase and non-ASCII, one for uppercase, one for digits.
_CLASS_OF_BYTE = np.arange(256, dtype=np.uint64)
_CLASS_OF_BYTE[[*string.ascii_lowercase.encode(), *range(0x80, 0x100)]] = ord("a")
_CLASS_OF_BYTE[list(string.ascii_uppercase.encode())] = ord("A")
_CLASS_OF_BYTE[list(string.digits.encode())] = ord("0")


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target probability to raw corpus probability for each hash bucket."""

    log_ratios: np.ndarray
    seed: int = 0

    def weigh(self, documents: DataFrame) -> DataFrame:
        """Add or replace `log_weight` (0 if the text is null or has no words) and `sampling_key`.

        The Gumbel noise is derived from a hash of `doc_id`, so task retries are deterministic.
        """
        compute_weights = partial(_compute_log_weights, log_ratios=self.log_ratios)
        log_weight = make_arrow_udf(documents.sparkSession, compute_weights, "double")(
            "text"
        )
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(self.seed), "doc_id"), 12) + 0.5
        ) / 2**52
        return documents.withColumn("log_weight", log_weight).withColumn(
            "sampling_key", F.col("log_weight") - F.log(-F.log(uniform))
        )


def fit_importance_model(
    documents: DataFrame,
    labels: DataFrame,
    buckets: int = 2**14,
    max_target_documents: int = 200_000,
    seed: int = 0,
) -> ImportanceModel:
    """Fit a model from the n-gram counts of all `documents` and of those labelled `quality` 1.

    The target set is a sample of at most `max_target_documents` of the latter, which bounds the
    size of the id broadcast. If the target set is empty, all weights are 1.
    """
    prepare_python_tasks(documents.sparkSession)
    positive_labels = _aggregate_labels(labels).filter("is_good")
    target_sample = bounded_sample(
        positive_labels, F.xxhash64("doc_id"), max_target_documents
    )

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * buckets, np.int64)
        for batch in batches:
            bucket_offsets = buckets * batch["is_good"].is_valid().to_numpy(
                zero_copy_only=False
            )
            for texts in iter_chunks(batch["text"], _CHUNK_BYTES):
                features, offsets = hash_ngrams(texts, buckets)
                features += np.repeat(bucket_offsets[: len(texts)], np.diff(offsets))
                counts += np.bincount(features.ravel(), minlength=len(counts))
                bucket_offsets = bucket_offsets[len(texts) :]
        non_target_counts, target_counts = counts.reshape(2, -1)
        columns = {
            "bucket": np.arange(buckets),
            "raw": non_target_counts + target_counts,
            "target": target_counts,
        }
        yield pa.record_batch(columns)

    totals = (
        documents.select("doc_id", "text")
        .join(F.broadcast(target_sample), "doc_id", "left")
        .mapInArrow(count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    raw_totals, target_totals = (
        np.bincount(totals["bucket"], totals[name], buckets)
        for name in ("raw", "target")
    )
    expected_totals = raw_totals * target_totals.sum() / max(raw_totals.sum(), 1)
    return ImportanceModel(
        np.log((target_totals + _PSEUDO_COUNT) / (expected_totals + _PSEUDO_COUNT)),
        seed,
    )


def resample(
    documents: DataFrame, labels: DataFrame, size: int | None = None
) -> DataFrame:
    """Return `doc_id`, `log_weight`, `sampling_key` and a `selected` flag for each document.

    The `size` documents with the largest keys are selected, or all if there are fewer. If `size` is
    None, the threshold minimizes misclassified labels, and everything is selected if no label is 0.
    Duplicate rows tie and are selected together. Null labels and other columns are ignored.
    """
    model = fit_importance_model(documents, labels)
    sampling_keys = _materialize_sampling_keys(model, documents)
    return sampling_keys.withColumn(
        "selected",
        F.col("sampling_key") >= _find_selection_threshold(sampling_keys, labels, size),
    )


def filter_selected(
    documents: DataFrame, labels: DataFrame, size: int | None = None
) -> DataFrame:
    """Return the full rows that `resample` selects, recomputing weights to avoid shuffling text."""
    model = fit_importance_model(documents, labels)
    threshold = _find_selection_threshold(
        _materialize_sampling_keys(model, documents), labels, size
    )
    weighted = model.weigh(
        documents.select("doc_id", "text", F.struct("*").alias("row"))
    )
    return weighted.filter(F.col("sampling_key") >= threshold).select("row.*")


def hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of the four n-grams ending at each word, and each text's word offset."""
    words = Words.of(texts)
    hashes = words.hashes()
    first_word_indices = words.offsets[words.offsets < len(hashes)]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_word_indices] = 0
        return shifted

    # A shape encodes whether the word repeats the previous one, plus the character classes of its
    # first byte and last two bytes.
    shapes = (hashes == lag(hashes)).astype(np.uint64)
    for positions in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shapes = shapes << np.uint64(8) | _CLASS_OF_BYTE.take(
            words.data.take(positions)
        )
    shapes = mix64(shapes)
    ngrams = [
        hashes,
        shapes,
        *(extend_hashes(lag(unigrams), unigrams) for unigrams in (hashes, shapes)),
    ]
    bucket_ids = (np.stack(ngrams) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(
        32
    )
    return bucket_ids.view(np.int64), words.offsets


def _compute_log_weights(texts: pa.Array, log_ratios: np.ndarray) -> pa.Array:
    log_weights = []
    for chunk in iter_chunks(texts, _CHUNK_BYTES):
        features, offsets = hash_ngrams(chunk, len(log_ratios))
        log_weights.append(segment_sums(log_ratios.take(features).sum(axis=0), offsets))
    return pa.array(np.concatenate(log_weights))


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
    return valid_labels.groupBy("doc_id").agg(F.expr("every(quality = 1) AS is_good"))


def _materialize_sampling_keys(
    model: ImportanceModel, documents: DataFrame
) -> DataFrame:
    return materialize(
        model.weigh(documents).select("doc_id", "log_weight", "sampling_key")
    )


def _find_selection_threshold(
    sampling_keys: DataFrame, labels: DataFrame, size: int | None
) -> float:
    """Return the minimum sampling key a document needs to be selected."""
    if size is None:
        return _tune_threshold(sampling_keys, labels)
    if size <= 0:
        return math.inf
    ranked = with_running_aggregates(
        sampling_keys, [], [F.desc("sampling_key")], {"rank": running_row_number()}
    )
    cutoff_row = ranked.filter(F.col("rank") == size).first()
    return cutoff_row.sampling_key if cutoff_row else -math.inf


def _tune_threshold(sampling_keys: DataFrame, labels: DataFrame) -> float:
    """Search for the best threshold on a logarithmic grid, which stays small at any corpus size."""
    bins = (
        lookup(sampling_keys, _aggregate_labels(labels), ["doc_id"], "inner")
        .groupBy(F.floor(F.asinh("sampling_key") * _THRESHOLDS_PER_UNIT).alias("cell"))
        .agg(F.expr("sum(IF(is_good, 1, -1)) AS balance"))
        .toArrow()
        .sort_by("cell")
    )
    errors = np.append(0, np.cumsum(bins["balance"]))
    split_index = int(np.argmin(errors))
    if not 0 < split_index < len(bins):
        return math.inf if split_index else -math.inf
    lower_bin, upper_bin = bins["cell"][split_index - 1 : split_index + 1].to_pylist()
    return (
        math.sinh((lower_bin + 1) / _THRESHOLDS_PER_UNIT)
        + math.sinh(upper_bin / _THRESHOLDS_PER_UNIT)
    ) / 2

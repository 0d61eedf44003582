"""Language identification from averaged embeddings of hashed subwords (Joulin et al., 2017).

The model is trained by stochastic gradient descent on a bounded sample of labelled passages, then
applied to full texts without a shuffle. A holdout set calibrates the scores and sets the minimum
vocabulary coverage a text needs for its prediction to be accepted.
"""

from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partlife.llm.arrays import iter_chunks, list_offsets, segment_sums, to_utf8_buffers
from partlife.llm.frames import (
    make_arrow_udf,
    bounded_sample,
    excerpt,
    with_struct_fields,
)

UNDETERMINED = "und"

_PREDICTION_COLUMNS = ("lang_pred", "score", "accepted")
_BUCKET_BITS = 18
_SUBWORD_BYTES = (2, 3, 4)
_NO_SUBWORD = 2**_BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EMBEDDING_DIM = 16
_NUM_SNIPPETS = 20_000
_MAX_SNIPPET_CHARACTERS = 128
_BATCH_SIZE = 32
_LEARNING_RATE = 2.0
_CHUNK_BYTES = 2**22


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with subword `embeddings`, a softmax `output` layer and calibration.

    The logits of a text with n subwords are scaled by `sharpness` * n / (n + `half_evidence`),
    because averaging alone would make confidence independent of text length.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 0.0
    least_familiar_share: float = 0.0

    @cached_property
    def _votes(self) -> np.ndarray:
        """Per-subword lookup table of language logits, a seen-in-training flag and a count of 1.

        The output layer is linear, so averaging these logits equals applying it to the average.
        """
        columns = [
            self.embeddings @ self.output,
            self.embeddings.any(axis=1),
            np.ones(_NO_SUBWORD),
        ]
        return np.pad(
            np.column_stack(columns).T.astype(np.float32, order="C"), ((0, 0), (0, 1))
        )

    def averages(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's mean logits, fraction of in-vocabulary subwords and subword count."""
        sums = np.hstack(
            [self._summed_votes(chunk) for chunk in iter_chunks(texts, _CHUNK_BYTES)]
        )
        means = sums[:-1] / np.maximum(sums[-1], 1)
        return means[:-1].T, means[-1], sums[-1]

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        scale = self.sharpness * counts / np.maximum(counts + self.half_evidence, 1)
        return _softmax(logits.astype(np.float64) * scale[:, None])

    def predict(self, texts: pa.Array, least_score: float) -> pa.StructArray:
        logits, coverage, counts = self.averages(texts)
        # `und` is at index 0 with probability 0, so argmax picks it only if all languages score 0.
        language_probs = self.probabilities(logits, counts) * (counts > 0)[:, None]
        probs = np.pad(language_probs, ((0, 0), (1, 0)))
        best = probs.argmax(axis=1)
        score = probs.max(axis=1)
        accepted = (
            (best > 0)
            & (score >= least_score)
            & (coverage >= self.least_familiar_share)
        )
        labels = pa.array([UNDETERMINED, *self.languages]).take(best)
        return pa.StructArray.from_arrays(
            [labels, score, accepted], _PREDICTION_COLUMNS
        )

    def _summed_votes(self, texts: pa.Array) -> np.ndarray:
        words = pc.ascii_split_whitespace(texts)
        encoded = words.flatten().dictionary_encode()
        buckets, word_offsets = hash_subwords(encoded.dictionary)
        word_ids = encoded.indices.to_numpy().astype(np.intp)
        text_offsets = list_offsets(words)
        word_sums = (
            segment_sums(row.take(buckets).sum(axis=0), word_offsets)
            for row in self._votes
        )
        return np.stack(
            [segment_sums(sums.take(word_ids), text_offsets) for sums in word_sums]
        )


def train_language_model(
    labelled: DataFrame,
    max_per_language: int = 1000,
    max_passages: int = 50_000,
    seed: int = 0,
    passage_characters: int | None = 600,
) -> LanguageModel:
    """Train a model on `text` and `lang`, skipping rows with a null `lang` or no letters in `text`.

    Samples one passage from each of at most `max_per_language` distinct texts per language, up to
    `max_passages` in total. `passage_characters` sets the passage length; None uses the full text.
    One fifth of the sample is held out for calibration.
    """
    sample_key = F.xxhash64(F.lit(seed), "text")
    passage = excerpt(F.col("text"), sample_key, passage_characters).alias("passage")
    passages = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select("lang", passage, sample_key.alias("draw"))
    sample = (
        bounded_sample(passages, F.col("draw"), max_per_language, "lang")
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .orderBy("rank", "lang")
        .take(max_passages)
    )
    languages = sorted({row.lang for row in sample})
    language_ids = {language: i for i, language in enumerate(languages)}
    train_set = [
        (row.passage, language_ids[row.lang]) for row in sample if row.rank % 5
    ]
    holdout_set = [
        (row.passage, language_ids[row.lang]) for row in sample if not row.rank % 5
    ]
    rng = np.random.default_rng(seed)
    model = LanguageModel(tuple(languages), *_train_sgd(train_set, len(languages), rng))
    return (
        _calibrate_model(model, holdout_set or train_set, rng) if train_set else model
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, least_score: float = 0.5
) -> DataFrame:
    """Add or replace `lang_pred`, its calibrated probability `score`, and `accepted`.

    Predictions use the full `text` and no other column. A prediction is rejected if it scores below
    `least_score` or the text's vocabulary coverage is too low. The result is `und` with score 0 if
    the text is null or has no letters, or if the model has no languages. Ties go to the language
    that sorts first. Duplicate rows are preserved.
    """
    predict_udf = make_arrow_udf(
        documents.sparkSession,
        lambda texts: model.predict(texts, least_score),
        "lang_pred string, score double, accepted boolean",
    )
    return with_struct_fields(documents, predict_udf("text"), *_PREDICTION_COLUMNS)


def hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket for each subword size and start byte, and each text's byte offset.

    Words are lowercased runs of letters. A subword lies within a word and its surrounding spaces.
    """
    letters = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"(?:^\pM|[^\pL\pM])\PL*", " "
    )
    data, offsets = to_utf8_buffers(pc.binary_join_element_wise(" ", letters, " ", ""))
    padded = np.append(data, [ord(" ")] * max(_SUBWORD_BYTES)).astype(np.uint32)
    shifted = [
        padded[shift : shift + len(data)] for shift in range(max(_SUBWORD_BYTES))
    ]
    packed = shifted[0]
    in_word = (shifted[0] != ord(" ")) | (shifted[1] != ord(" "))
    buckets = []
    for size in _SUBWORD_BYTES:
        packed = packed << 8 | shifted[size - 1]
        hashed = packed * _HASH_MULTIPLIER >> (32 - _BUCKET_BITS)
        buckets.append(np.where(in_word, hashed, _NO_SUBWORD))
        in_word = in_word & (shifted[size - 1] != ord(" "))
    return np.stack(buckets, dtype=np.intp), offsets


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return weights / weights.sum(axis=1, keepdims=True)


def _sample_snippets(
    passages: list[tuple[str, int]], count: int, rng: np.random.Generator
) -> tuple[pa.Array, np.ndarray]:
    """Sample random word spans, from one word to a few lines long, with their language labels."""
    texts, labels = [], []
    lengths = _MAX_SNIPPET_CHARACTERS ** rng.uniform(0.3, 1, count)
    indices = rng.integers(len(passages), size=count)
    for index, relative_pos, length in zip(indices, rng.random(count), lengths):
        passage, label = passages[index]
        anchor = int(relative_pos * len(passage))
        span = int(length)
        start = max(passage.rfind(" ", 0, anchor) + 1, anchor - span)
        end = passage.find(" ", start + span, start + 2 * span)
        texts.append(passage[start : end if end > 0 else start + 2 * span])
        labels.append(label)
    return pa.array(texts, pa.string()), np.array(labels)


def _train_sgd(
    passages: list[tuple[str, int]], num_languages: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Train the embeddings and output layer by minibatch SGD on the cross-entropy loss.

    Embeddings are initialised to zero and remain zero for unseen subwords. Most snippets are mixed
    with a smaller fraction of another snippet. Without this augmentation, the languages of a mixed
    text could cancel out and cause a third language to be predicted.
    """
    embeddings = np.zeros((_NO_SUBWORD, _EMBEDDING_DIM), np.float32)
    output = rng.normal(
        0, _EMBEDDING_DIM**-0.5, (_EMBEDDING_DIM, num_languages)
    ).astype(np.float32)
    if num_languages < 2:
        return embeddings, output
    num_steps = max(_NUM_SNIPPETS, 5 * len(passages)) // _BATCH_SIZE
    snippets, labels = _sample_snippets(passages, num_steps * _BATCH_SIZE, rng)
    buckets, offsets = hash_subwords(snippets)
    for step in range(num_steps):
        batch = slice(step * _BATCH_SIZE, (step + 1) * _BATCH_SIZE)
        active_buckets, freqs = _subword_frequencies(
            buckets, offsets[batch.start : batch.stop + 1]
        )
        mix_weights = (
            rng.uniform(-0.15, 0.5, (_BATCH_SIZE, 1)).clip(0).astype(np.float32)
        )
        freqs += mix_weights * (np.roll(freqs, 1, axis=0) - freqs)
        hidden = freqs @ embeddings[active_buckets]
        error = _softmax(hidden @ output)
        error[np.arange(_BATCH_SIZE), labels[batch]] -= 1
        learning_rate = _LEARNING_RATE * (1 - step / num_steps)
        embeddings[active_buckets] -= learning_rate * freqs.T @ (error @ output.T)
        output -= learning_rate / _BATCH_SIZE * hidden.T @ error
    return embeddings, output


def _subword_frequencies(
    buckets: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct buckets within `offsets`, and their relative frequencies per text."""
    buckets = buckets[:, offsets[0] : offsets[-1]]
    lengths = np.diff(offsets)
    text_indices = np.broadcast_to(
        np.repeat(np.arange(len(lengths)), lengths), buckets.shape
    )
    active_buckets, columns = np.unique(
        buckets[buckets != _NO_SUBWORD], return_inverse=True
    )
    counts = np.zeros((len(lengths), len(active_buckets)), np.float32)
    np.add.at(counts, (text_indices[buckets != _NO_SUBWORD], columns), 1)
    return active_buckets, counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _calibrate_model(
    model: LanguageModel, passages: list[tuple[str, int]], rng: np.random.Generator
) -> LanguageModel:
    """Grid-search the logit scaling on holdout log loss and set the minimum vocabulary coverage."""
    snippets, labels = _sample_snippets(passages, _NUM_SNIPPETS // 5, rng)
    logits, coverage, counts = model.averages(snippets)

    def log_loss(candidate: LanguageModel) -> float:
        true_label_probs = candidate.probabilities(logits, counts)[
            np.arange(len(labels)), labels
        ]
        return -np.log(true_label_probs + 1e-9).mean()

    min_coverage = (
        float(np.quantile(coverage[counts > 0], 0.05)) / 2 if counts.any() else 0.0
    )
    candidates = (
        replace(
            model,
            sharpness=sharpness,
            half_evidence=midpoint,
            least_familiar_share=min_coverage,
        )
        for sharpness, midpoint in product(
            2 ** np.arange(-3, 6, 0.5), 2.0 ** np.arange(10)
        )
    )
    return min(candidates, key=log_loss)

"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from partlife.llm import bpe, segments
from partlife.llm.queries import bpe_round_trip
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, read_sample_column

TEXT_FRAGMENTS = [
    *"aaTtse '.,\n\n\t!1é漢  \x85",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "==",
    "00",
]
TRICKY_TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=8
)


@pytest.fixture(scope="module")
def file(tokenizer_dir) -> str:
    return f"{tokenizer_dir}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def library(file) -> Tokenizer:
    return Tokenizer.from_file(file)


@pytest.fixture(scope="module")
def codec(file) -> bpe.BytePairCodec:
    return bpe.BytePairCodec(Path(file).read_text(encoding="utf-8"))


@given(TRICKY_TEXTS)
@settings(max_examples=300, deadline=None, database=None)
def test_encoding_matches_reference_and_round_trips(codec, library, texts):
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert codec.decode(token_ids).to_pylist() == texts


def test_full_cache_does_not_change_token_ids(codec, library, monkeypatch):
    monkeypatch.setattr(segments, "_MEMORY_BYTES", 0)
    text = generate_text(500, letters="qwzxj")
    assert (
        codec.encode(pa.array([text] * 2)).to_pylist() == [library.encode(text).ids] * 2
    )


def test_edge_case_rows_round_trip(odd_documents, no_documents, file, library):
    rows = bpe.decode(bpe.encode(odd_documents, file), file).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 1
    for row in rows:
        assert row.ids == library.encode(row.text or "").ids
        assert row.decoded == (row.text or "")
    assert bpe.decode(bpe.encode(no_documents, file), file).collect() == []


def test_decode_tolerates_null_invalid_and_truncated_ids(spark, file, library):
    partial_emoji_ids = library.encode("🚲").ids[:1]
    rows = [(None,), ([-1, None, 10**6, 0],), (partial_emoji_ids,)]
    ids_df = spark.createDataFrame(rows, "ids array<int>")
    decoded = [row.decoded for row in bpe.decode(ids_df.coalesce(1), file).collect()]
    assert decoded == ["", "!", library.decode(partial_emoji_ids)]


def test_rejects_non_byte_level_tokenizer(no_documents, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(no_documents, f"{tokenizer_dir}/word_bpe_49k.json")


def test_sample_digests_match_reference(spark, sample_dir, library):
    texts = read_sample_column(sample_dir)
    expected = [
        (
            doc_id,
            len(encoding.ids),
            sha256(",".join(map(str, encoding.ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), encoding in zip(
            texts.items(), library.encode_batch([*texts.values()])
        )
    ]
    assert sorted(bpe_round_trip(spark, sample_dir).collect()) == sorted(expected)

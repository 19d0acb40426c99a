import os
import sys
from collections import Counter
from itertools import batched, groupby
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import records, sorted_tuples
from tests.llm import corpus
from tidewaiter.llm.packing import (
    POSITION_BITS,
    binary_lengths,
    bucket_by_length,
    decompose,
    pack,
)
from tidewaiter.llm.tokenizer import DEFAULT_FILE, Encoder


def tokenizer_path(name: str = DEFAULT_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder()


@settings(deadline=None)
@given(
    st.lists(
        st.text(max_size=5) | st.sampled_from([" ", "  ", "\n", "'s", "<|endoftext|>"])
    )
)
def test_fast_encoder_matches_reference_tokenizer(encoder, plain_ids, fragments):
    assert encoder.encode("".join(fragments)).tolist() == plain_ids("".join(fragments))


def test_encoders_agree_on_unicode_character_classes(encoder, plain_ids):
    characters = (chr(n) for n in range(sys.maxunicode + 1) if not 0xD800 <= n < 0xE000)
    for batch in batched(characters, 50_000):
        # The "'s" suffix remains a single token only after a letter, digit or whitespace.
        text = "'s".join(batch)
        assert encoder.encode(text).tolist() == plain_ids(text)


@pytest.mark.parametrize("character", [" ", "x"])
def test_encodes_long_run_of_repeated_character(encoder, plain_ids, character):
    text = character * 1_200_000 + "."
    assert encoder.encode(text).tolist() == plain_ids(text)


def test_token_ids_match_without_tiktoken(plain_ids, monkeypatch):
    monkeypatch.setitem(sys.modules, "tiktoken", None)
    assert Encoder().encode("naïve 😀 <|endoftext|>").tolist() == plain_ids(
        "naïve 😀 <|endoftext|>"
    )


def test_encoder_supports_other_tokenizer_types():
    path = tokenizer_path("word_bpe_49k.json")
    text = "Mixed CASE,  and   spaces"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert Encoder(path).encode(text).tolist() == expected


def test_binary_lengths_splits_into_powers_of_two():
    assert binary_lengths(4500, 2048) == [2048, 2048, 256, 128, 16, 4]
    assert binary_lengths(2048, 2048) == [2048]
    assert binary_lengths(7, 2048) == [4, 2, 1]


def test_chunks_reconstruct_edge_case_documents(spark, plain_ids):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.EDGE_CASE_ROWS)
    )
    chunks = records(decompose(docs, end_id=1).orderBy("draw", "start"))
    reconstructed = Counter()
    for _, doc_chunks in groupby(chunks, lambda chunk: chunk["draw"]):
        ids = []
        for chunk in doc_chunks:
            assert chunk["start"] == len(ids) and 4 * chunk["length"] == len(
                chunk["ids"]
            )
            assert chunk["length"].bit_count() == 1 and chunk["length"] <= 2048
            ids += np.frombuffer(chunk["ids"], "<u4").tolist()
        reconstructed[chunk["doc_id"], chunk["doc_tokens"], *ids] += 1
    expected = [
        (doc_id, [*plain_ids(text), 1]) for doc_id, text, _ in corpus.EDGE_CASE_ROWS
    ]
    assert reconstructed == Counter(
        (doc_id, len(ids), *ids) for doc_id, ids in expected
    )


def test_buckets_have_contiguous_sequence_ids_and_full_batches(spark):
    docs = corpus.documents(
        spark, [(n % 150, corpus.prose(n % 150, n % 50)) for n in range(300)]
    )

    def pack_sequences(df):
        return bucket_by_length(
            decompose(df, end_id=1, max_length=32), batch_tokens=64
        ).toArrow()

    sequences = pack_sequences(docs)
    actual = sorted_tuples(
        sequences, "bucket", "sequence_id", "length", "offset", "batch"
    )
    bucket_sizes = Counter(bucket for bucket, *_ in actual)
    assert actual == [
        (
            bucket,
            (bucket << POSITION_BITS) + position,
            2**bucket,
            0,
            position // (64 >> bucket),
        )
        for bucket in range(6)
        for position in range(bucket_sizes[bucket])
    ]
    assert sorted_tuples(pack_sequences(docs.repartition(3))) == sorted_tuples(
        sequences
    )


@pytest.mark.parametrize("end_id, widths", [(1, [1, 2]), (65_535, [2]), (65_536, [4])])
def test_narrow_token_ids_use_smallest_width_and_round_trip(spark, end_id, widths):
    docs = corpus.documents(spark, corpus.EDGE_CASE_ROWS)
    widths_df = decompose(docs, end_id=end_id, narrow=True).selectExpr(
        "length(ids) div length"
    )
    assert sorted_tuples(widths_df.distinct()) == [(width,) for width in widths]
    full_width_df = bucket_by_length(decompose(docs, end_id=end_id))
    assert sorted_tuples(pack(docs, end_id=end_id)) == sorted_tuples(full_width_df)


def test_empty_input_returns_no_sequences(spark):
    assert (
        sorted_tuples(
            bucket_by_length(decompose(corpus.documents(spark, []), end_id=1))
        )
        == []
    )


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError):
        decompose(corpus.documents(spark, []), end_id=1, max_length=1000)

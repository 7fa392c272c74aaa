"""Test chunked tokenization against unchunked SentencePiece, and the encode/decode round trip."""

import os
import random
import struct
from itertools import pairwise, product
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from kitchenscope.errors import InputError
from kitchenscope.llm.queries import token_round_trip
from kitchenscope.llm.tokenization import DEFAULT_MODEL, best_states, decode, encode
from kitchenscope.sources.files import create_small_dataframe
from tests.helpers import load_table, collect_sorted_tuples
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_prose,
)


@pytest.fixture(scope="module")
def model_bytes():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


def to_unigram_model(model_bytes):
    """Return a unigram model with the same vocabulary and a moderate score for runs of spaces.

    Their original score of -1e9 would lose precision in SentencePiece's own float32 sums.
    """
    old_score, new_score = (
        struct.pack("<Bf", 0x15, score) for score in (-1e9, -30_000)
    )
    return model_bytes.replace(old_score, new_score) + b"\x12\x02\x18\x01"


def generate_edge_case_texts():
    """Return texts with chunk boundaries inside words, runs and out-of-vocabulary characters."""
    rng = random.Random(8)
    fragments = [*"ab \n\r.=", "  ", "the", "tion", "梦", "\U0001f35c", "▁", "\0"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 400))) for _ in range(40)]
    texts += [
        pattern * repeats
        for pattern in ("a", " ", "=", "ab")
        for repeats in (1, 95, 333)
    ]
    return [*texts, "", generate_prose(1, 300), generate_prose(2, 300).replace(" ", "")]


@pytest.mark.parametrize("chunks", [1, 2, 3, 5, 6])
def test_best_states_finds_highest_scoring_path(chunks):
    rng = random.Random(chunks)
    state_counts = [1, *(rng.randint(1, 4) for _ in range(chunks - 1)), 1]
    matrices = [
        [[rng.random() for _ in range(n_cols)] for _ in range(n_rows)]
        for n_rows, n_cols in pairwise(state_counts)
    ]

    def score_path(path):
        return sum(matrix[a][b] for matrix, (a, b) in zip(matrices, pairwise(path)))

    assert tuple(best_states(matrices)) == max(
        product(*map(range, state_counts)), key=score_path
    )


@pytest.mark.parametrize("giant_bytes", [0, 10**6])
def test_token_ids_match_sentencepiece_regardless_of_chunk_boundaries(
    spark, model_bytes, giant_bytes
):
    texts = generate_edge_case_texts()
    encoded_df = encode(
        documents(spark, texts), giant_bytes=giant_bytes, chunk_chars=37
    )
    expected = SentencePieceProcessor(model_proto=model_bytes).encode(texts)
    assert collect_sorted_tuples(encoded_df, "doc_id", "token_ids") == list(
        enumerate(expected)
    )


def test_encodes_very_long_single_character_runs(spark, model_bytes):
    texts = ["x" * 300_001, f"a{' ' * 70_000}b"]
    expected = SentencePieceProcessor(model_proto=model_bytes).encode(texts)
    actual = collect_sorted_tuples(
        encode(documents(spark, texts)), "doc_id", "token_ids"
    )
    assert actual == list(enumerate(expected))


def test_unigram_model_produces_optimal_segmentation(spark, model_bytes, tmp_path):
    (tmp_path / "unigram.model").write_bytes(to_unigram_model(model_bytes))
    model = SentencePieceProcessor(model_proto=to_unigram_model(model_bytes))
    texts = [
        generate_prose(seed, 60, 99).replace(" ", " " * (seed % 2))
        for seed in range(10)
    ]
    assert model.encode(texts) != SentencePieceProcessor(
        model_proto=model_bytes
    ).encode(texts)
    encoded_df = encode(documents(spark, texts), f"{tmp_path}/unigram.model", 0, 40)
    for text, ids in encoded_df.select("text", "token_ids").collect():
        assert model.decode(ids) == text
        assert sum(map(model.get_score, ids)) == sum(
            map(model.get_score, model.encode(text))
        )


def test_sample_documents_match_sentencepiece_and_round_trip(
    spark, medium_data, model_bytes
):
    model = SentencePieceProcessor(model_proto=model_bytes)
    docs = load_table(medium_data, "documents")
    actual = collect_sorted_tuples(
        token_round_trip(spark, medium_data), "doc_id", "token_ids", "round_trip"
    )
    assert actual == sorted(
        (row["doc_id"], model.encode(row["text"]), True) for row in docs
    )


def test_round_trips_edge_case_rows(spark, as_if_huge):
    actual = collect_sorted_tuples(
        decode(encode(create_edge_case_documents(spark))), "doc_id", "decoded", "ids"
    )
    expected = [(doc_id, text or "", "kept") for doc_id, text, _ in EDGE_CASE_ROWS]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_handles_invalid_token_ids_and_empty_input_and_rejects_small_chunks(spark):
    rows = [(0, None), (1, []), (2, [0]), (3, [None]), (4, [-1]), (5, [10**6])]
    tokens_df = create_small_dataframe(spark, rows, "n int, token_ids array<int>")
    actual = collect_sorted_tuples(decode(tokens_df), "n", "decoded")
    assert [text for _, text in actual] == [None, "", *[" ⁇ "] * 4]
    assert decode(encode(documents(spark, []))).isEmpty()
    with pytest.raises(InputError, match="at least 32"):
        encode(documents(spark, []), chunk_chars=8)

"""Tests for phrase fingerprints against the exact Jaccard similarity of the phrase sets."""

import pytest
from pyspark.sql import functions as F

from kitchenscope.llm.phrase_fingerprints import (
    add_fingerprint,
    estimate_jaccard,
    extract_lz78_phrases,
    signature,
)
from kitchenscope.sources.files import create_small_dataframe
from tests.helpers import collect_sorted_tuples
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_prose,
)


def compute_similarities(spark, pairs):
    df = create_small_dataframe(
        spark, [(i, *pair) for i, pair in enumerate(pairs)], "n int, a string, b string"
    )
    df = add_fingerprint(add_fingerprint(df, "a", "a"), "b", "b")
    return [
        similarity
        for _, similarity in collect_sorted_tuples(
            df, "n", estimate_jaccard(F.col("a"), F.col("b"))
        )
    ]


def test_each_lz78_phrase_extends_an_earlier_phrase():
    assert extract_lz78_phrases("abababaab") == {"a", "b", "ab", "aba"}
    assert extract_lz78_phrases("") == set()


def test_estimate_approximates_exact_jaccard_similarity(spark):
    text = generate_prose(1, 600)
    other_text = generate_prose(2, 600)
    pairs = [
        (text, text[:offset] + other_text[offset:])
        for offset in range(0, len(text), 200)
    ]
    pairs += [("abcd", "abxy"), (text, "0123456789" * 50)]
    expected = [
        len(extract_lz78_phrases(a) & extract_lz78_phrases(b))
        / len(extract_lz78_phrases(a) | extract_lz78_phrases(b))
        for a, b in pairs
    ]
    assert compute_similarities(spark, pairs) == pytest.approx(expected, abs=0.13)


def test_similarity_of_identical_empty_and_null_inputs(spark):
    pairs = [(generate_prose(1), generate_prose(1)), ("", None), ("", "a")]
    assert compute_similarities(spark, pairs) == [1, 1, 0]
    null_similarity = estimate_jaccard(
        F.lit(None).cast("string"), F.lit(signature("a"))
    )
    assert spark.range(1).select(null_similarity).first()[0] is None


def test_handles_edge_case_rows_and_empty_input(spark):
    actual = collect_sorted_tuples(
        add_fingerprint(create_edge_case_documents(spark)),
        "doc_id",
        "fingerprint",
        "key",
    )
    expected = [
        (doc_id, signature(text or ""), "kept") for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert add_fingerprint(documents(spark, [])).isEmpty()

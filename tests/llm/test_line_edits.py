"""Tests for edit distance bounds against the exact distance. All lines are synthetic."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from kitchenscope.llm import line_edits
from kitchenscope.llm.line_edits import (
    letter_counts,
    passes_letter_count_filter,
    passes_prefix_filter,
    similar,
)
from kitchenscope.sources.files import create_small_dataframe
from tests.llm.helpers import generate_prose


def evaluate_line_pairs(spark, pairs, min_similarity=0.8):
    lines = [line_edits.with_length(F.col(name)) for name in "ab"]
    max_distance = (
        F.greatest(F.length("a"), F.length("b")) * (1 - min_similarity) + 1e-6
    )
    count_columns = {
        f"letters_{i}": letter_counts(line) for i, line in enumerate(lines)
    }
    df = create_small_dataframe(spark, pairs, "a string, b string").withColumns(
        count_columns
    )
    df = df.repartition(4).select(
        (F.levenshtein("a", "b") <= max_distance).alias("exact"),
        similar(*lines, min_similarity).alias("similar"),
        passes_prefix_filter(*lines, min_similarity).alias("openings"),
        passes_letter_count_filter(*map(F.col, count_columns), min_similarity).alias(
            "letters"
        ),
    )
    return df.collect()


def apply_random_edits(rng, line, num_edits, alphabet):
    chars = list(line)
    prefix_fraction = rng.choice([0.25, 1])
    for _ in range(num_edits):
        position = int(rng.random() * prefix_fraction * len(chars))
        chars[position : position + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return "".join(chars)


@pytest.fixture
def bounds_only(monkeypatch):
    """Stub out the full edit distance check so that pairs requiring it evaluate to null."""
    monkeypatch.setattr(line_edits, "_at_most", lambda *_: F.lit(None).cast("boolean"))


@pytest.mark.parametrize("min_similarity", [0.5, 0.8, 0.95, 1.0])
def test_bounds_are_consistent_with_exact_edit_distance(spark, min_similarity):
    rng, pairs = random.Random(11), []
    for length in [*range(1, 600), 2100, 2700, 3000]:
        alphabet = rng.choice(
            ["ab ", "abcdefghijklmnop  ", "aé1日\U00020000\U0001d41a "]
        )
        line = "".join(rng.choices(alphabet, k=length))
        num_edits = rng.randint(0, int(length * (1 - min_similarity) * 4) + 2)
        rotated = line[num_edits // 4 :] + line[: num_edits // 4]
        for variant in (apply_random_edits(rng, line, num_edits, alphabet), rotated):
            pairs += [(line, variant), (variant[::-1], line[::-1])]
    results = evaluate_line_pairs(spark, pairs, min_similarity)
    assert 10 < sum(row.exact for row in results) < len(results) - 10
    assert all(row.similar == row.exact for row in results)
    assert all(row.openings and row.letters for row in results if row.exact)


def test_bounds_reject_most_pairs_with_shared_passage(spark, bounds_only):
    passage = generate_prose(99, 40)
    lines = [
        f"{generate_prose(i, 5 + i)} {passage} {generate_prose(100 + i, 35 - i)}"
        for i in range(30)
    ]
    results = evaluate_line_pairs(spark, list(combinations(lines, 2)))
    assert sum(row.similar is False for row in results) > 0.9 * len(results)
    assert sum(not row.openings for row in results) > 0.7 * len(results)


def test_bounds_accept_scattered_word_insertions_and_deletions(spark, bounds_only):
    pairs = []
    for seed in range(30):
        words = generate_prose(seed, 150, 150).split()
        edited_words = [
            *words[:5],
            "inserted",
            *words[5:70],
            "too",
            *words[70:140],
            *words[141:],
        ]
        pairs.append((" ".join(words), " ".join(edited_words)))
    assert all(row.similar for row in evaluate_line_pairs(spark, pairs))


def test_letter_count_filter_rejects_pairs_just_past_threshold(spark):
    line = "a" * 10
    pairs = [
        (line, line[num_edits:] + replacement * num_edits)
        for replacement in ("b", "é", "")
        for num_edits in (2, 3)
    ]
    results = sorted(
        (row.exact, row.letters) for row in evaluate_line_pairs(spark, pairs)
    )
    assert results == [(False, False)] * 3 + [(True, True)] * 3

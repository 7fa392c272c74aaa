"""Test normalization, lexicon matching and training with synthetic insults and obfuscations."""

import random
import zlib

import pytest

from kitchenscope.llm.lexicon import LexiconMatcher, normalize_words
from kitchenscope.llm.queries import toxicity_scores
from kitchenscope.llm.toxicity import EXCEPTIONS, INSULTS, ToxicityModel
from kitchenscope.sources.files import create_small_dataframe
from tests.helpers import load_table, collect_dicts, save_table, collect_sorted_tuples
from tests.llm.helpers import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    get_sorted_ids,
    create_edge_case_documents,
    generate_prose,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You 1d10t!", ["idiot*"]),
        ("mоrоn, ｓｃｕｍ; l0$3r", ["moron", "scum", "loser"]),
        ("stu​píd id!ots", ["stupid", "idiot*"]),
        ("SHUT\n  up$$$", ["shut up"]),
        ("an oxymoron in the trashy scumble", []),
        ("Take out the trash, trash. The trash can", ["trash"]),
        ("idiot-proof idiot", ["idiot*"]),
        ("", []),
    ],
)
def test_matches_obfuscated_terms_and_respects_exceptions(text, terms):
    assert [
        term
        for term, _ in LexiconMatcher(INSULTS, EXCEPTIONS).find(normalize_words(text))
    ] == terms


def test_automaton_matches_brute_force_lookup():
    rng = random.Random(6)
    words = ["".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(2000)]
    weights = {"ab": 1, "aba*": 2, "abab": 3, "b*": 0.5}
    max_weights = [
        max(
            w * (word == t or t[-1] == "*" and word.startswith(t[:-1]))
            for t, w in weights.items()
        )
        for word in words
    ]
    assert [weight for _, weight in LexiconMatcher(weights, []).find(words)] == [
        w for w in max_weights if w
    ]
    assert LexiconMatcher({}, []).find(words) == []


def test_same_insult_scores_lower_in_longer_text(spark):
    df = documents(
        spark, [f"{generate_prose(0, n_words)} moron" for n_words in (5, 100, 20_000)]
    )
    short_score, medium_score, long_score = (
        row[1] for row in collect_sorted_tuples(ToxicityModel().score(df))
    )
    assert 1 > short_score > medium_score > 0.5 > long_score > 0


def test_generalizes_to_unseen_variants_of_learned_insults(spark, as_if_huge):
    rng = random.Random(7)

    def generate_insults():
        return " ".join(
            f"grawk{rng.choice('aeiou')}{rng.choice('nrst')}" for _ in range(3)
        )

    train_df = documents(
        spark,
        [
            f"{generate_prose(n)} {generate_insults() if n % 5 == 0 else ''}"
            for n in range(100)
        ],
    )
    labels_df = create_small_dataframe(
        spark, [(n, int(n % 5 == 0)) for n in range(100)], LABEL_SCHEMA
    )
    model = ToxicityModel().fit(train_df, labels_df, max_examples=80)
    test_df = documents(
        spark, [f"{generate_prose(200)} GR4WKYZ grawkish", generate_prose(200)]
    )
    assert [row[1] >= 0.5 for row in collect_sorted_tuples(model.score(test_df))] == [
        True,
        False,
    ]


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    labels = load_table(medium_data, "labels")
    held_out = {
        r["doc_id"]: r["toxic"]
        for r in labels
        if zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0
    }
    scores_by_id = {
        row["doc_id"]: row for row in collect_dicts(toxicity_scores(spark, medium_data))
    }
    assert all(
        scores_by_id[row["doc_id"]]["held_out"] == (row["doc_id"] in held_out)
        for row in labels
    )
    label_matches = [
        scores_by_id[doc_id]["predicted"] == toxic for doc_id, toxic in held_out.items()
    ]
    assert sum(label_matches) >= 0.95 * len(label_matches)

    flipped_labels = [
        {**row, "toxic": row["toxic"] ^ (row["doc_id"] in held_out)} for row in labels
    ]
    save_table(tmp_path, "labels", flipped_labels, LABEL_SCHEMA)
    save_table(
        tmp_path, "documents", load_table(medium_data, "documents"), DOCUMENT_SCHEMA
    )
    assert {
        row["doc_id"]: row
        for row in collect_dicts(toxicity_scores(spark, str(tmp_path)))
    } == scores_by_id


def test_handles_edge_case_rows(spark):
    labels_df = create_small_dataframe(
        spark, [(1, 1), (1, 0), (3, None), (None, 1), (7, 0), (99, 1)], LABEL_SCHEMA
    )
    df = create_edge_case_documents(spark)
    scores = ToxicityModel().fit(df, labels_df).score(df).collect()
    assert get_sorted_ids(scores) == get_sorted_ids(EDGE_CASE_ROWS)
    assert {row["score"] for row in scores} == {0}


def test_handles_empty_input(spark):
    model = ToxicityModel().fit(
        documents(spark, []), create_small_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert model == ToxicityModel() and model.score(documents(spark, [])).isEmpty()

"""Tests for fuzzy line deduplication against a brute-force, all-pairs reference."""

import random
import re

import duckdb
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kitchenscope.llm import line_dedup, line_grams, tables
from kitchenscope.llm.line_dedup import dedup_lines
from kitchenscope.llm.line_simhash import fingerprint_lines
from kitchenscope.llm.tables import row_key
from kitchenscope.operators.skew import BROADCAST_SETTING
from kitchenscope.sources import scratch
from tests.helpers import spark_settings, collect_sorted_tuples
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_prose,
    reference_connected_components,
)


def normalize_line(line):
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def fingerprint_by_hand(normal):
    without_digits = re.sub("[0-9]", "", normal)
    feature_text = (
        without_digits if len(without_digits) >= 0.8 * len(normal) else normal
    )
    features, tokens = set(feature_text.split(" ")), feature_text.split()
    if 5 * len(features) < len(normal.split()):
        features = {" ".join(tokens[i : i + 5]) for i in range(len(tokens) - 4)}
    bit_columns = zip(
        *(f"{xxh64_intdigest(feature.encode(), 42):064b}" for feature in features)
    )
    return int(
        "".join(str(int(2 * bits.count("1") > len(features))) for bits in bit_columns),
        2,
    )


def find_similar_pairs(normalized_lines):
    """Return all pairs of ASCII lines with an edit similarity of at least 0.8."""
    query = """
        WITH lines AS (SELECT unnest(?) AS text)
        SELECT a.text, b.text FROM lines a JOIN lines b ON a.text < b.text
        WHERE 5 * levenshtein(a.text, b.text) <= greatest(length(a.text), length(b.text))
    """
    return set(duckdb.execute(query, [list(normalized_lines)]).fetchall())


def reference_dedup(texts):
    normalized_lines = {
        normalize_line(line) for text in texts for line in text.split("\n")
    } - {""}
    edges = find_similar_pairs(normalized_lines)
    component_by_line = reference_connected_components(
        sorted(normalized_lines), lambda a, b: (a, b) in edges
    )
    seen = set()

    def is_first_occurrence(line):
        component = component_by_line.get(normalize_line(line))
        is_first = component is None or component not in seen
        seen.add(component)
        return is_first

    deduped_texts = [
        "\n".join(filter(is_first_occurrence, text.split("\n"))) for text in texts
    ]
    return deduped_texts, len(normalized_lines) - len(set(component_by_line.values()))


def test_removes_near_duplicates_and_preserves_other_lines(spark):
    notice = "Copyright {} by the Example Publishing Company, all rights reserved."
    texts = [
        f"Own words.\n\n{notice.format(2019)}\n---\n10 20 30\nown   WORDS",
        f"---\n\n{notice.format(2024).upper()}\n40 50 60\nwords own",
        "own words",
    ]
    assert collect_sorted_tuples(
        dedup_lines(documents(spark, texts)), "doc_id", "text", "n_lines_removed"
    ) == [
        (0, f"Own words.\n\n{notice.format(2019)}\n---\n10 20 30", 1),
        (1, "---\n\n40 50 60\nwords own", 1),
        (2, "", 1),
    ]


def test_edit_chains_and_dense_clusters_match_reference(spark, either_size):
    rng, lines = random.Random(3), []
    for cluster_id, size in enumerate([90, 25, 25, 5, 5, 1]):
        variants = [generate_prose(cluster_id, 30).split()]
        for _ in range(size):
            words = list(variants[0] if cluster_id == 0 else rng.choice(variants))
            words[rng.randrange(30)] = f"x{rng.choice('abcdefghij')}"
            # Reordered words have the same SimHash but fail the edit distance check.
            variants.append(rng.sample(words, 30) if rng.random() < 0.1 else words)
        lines += map(" ".join, variants)
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 3)]
    expected, fuzzy_matches = reference_dedup(texts)
    assert fuzzy_matches > 20
    result_df = dedup_lines(documents(spark, texts), bucket_rows=16)
    assert collect_sorted_tuples(result_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_single_word_edits_cluster_by_edit_similarity_only(spark):
    rng, texts = random.Random(5), []
    for seed, length in enumerate([4, 6, 8, 10, 20, 30] * 12):
        words = normalize_line(generate_prose(seed, length)).split()
        texts.append(" ".join(words))
        words[rng.randrange(length)] = "other"
        texts.append(" ".join(words))
    expected, fuzzy_matches = reference_dedup(texts)
    assert fuzzy_matches > 50
    result_df = dedup_lines(documents(spark, texts))
    assert collect_sorted_tuples(result_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_similarity_threshold_is_exact_across_line_lengths(spark):
    rng, texts = random.Random(7), []
    for length in range(5, 160):
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=length))
        max_edits = length // 5
        texts.append(
            "\n".join(
                [line, line[max_edits:], line[: -max_edits - 1] + "ü" * (max_edits + 1)]
            )
        )
    expected = ["\n".join(text.split("\n")[::2]) for text in texts]
    result_df = dedup_lines(documents(spark, texts))
    assert collect_sorted_tuples(result_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_lines_with_shared_passage_match_reference(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_BLOCK_LINES", 4)
    monkeypatch.setattr(line_grams, "_LINES_PER_TURN", 64)
    passage, texts = generate_prose(99, 25), []
    for seed in range(40):
        prefix_words = generate_prose(seed, 16 + seed % 8).split()
        texts += [
            " ".join([*words, passage])
            for words in (prefix_words, ["other", *prefix_words[2:]])
        ]
    expected, fuzzy_matches = reference_dedup(texts)
    assert 40 <= fuzzy_matches < 60
    result_df = dedup_lines(documents(spark, texts))
    assert collect_sorted_tuples(result_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_pairs_are_distributed_evenly_across_shared_buckets(spark):
    def make_candidate(side, buckets):
        group = F.xxhash64("id", F.lit(side))
        return F.struct(group.alias("group"), F.lit(buckets).alias("buckets"))

    pair = make_candidate(0, [1, 2, 3, 5, 8]), make_candidate(1, [2, 3, 4, 5, 8, 9])
    assigned_buckets = line_dedup._meeting_place(*pair), line_dedup._meeting_place(
        *reversed(pair)
    )
    counts_df = (
        spark.range(1000)
        .groupBy(assigned_buckets[0].alias("there"), assigned_buckets[1].alias("back"))
        .count()
    )
    assert collect_sorted_tuples(counts_df, "there", "back") == [
        (2, 2),
        (3, 3),
        (5, 5),
        (8, 8),
    ]
    assert all(
        200 < count < 300 for (count,) in collect_sorted_tuples(counts_df, "count")
    )


def test_band_join_reuses_shuffle_exchange(spark, monkeypatch, capsys):
    def explain_and_materialize(df, *args, **kwargs):
        df.explain()
        return scratch.materialize_measuring(df, *args, **kwargs)

    monkeypatch.setattr(tables, "materialize_measuring", explain_and_materialize)
    with spark_settings(spark, {"spark.sql.adaptive.enabled": False}):
        line_grams.assign_ngram_buckets(
            documents(spark, [generate_prose(1, 30)]).selectExpr("text AS raw"), 0.8
        )
    assert "ReusedExchange" in capsys.readouterr().out.partition("LeftSemi")[2]


def test_lines_matching_on_many_bands_share_one_bucket(spark):
    line = generate_prose(1, 80, 80)
    raw_df = documents(
        spark, [line, f"{line} again", generate_prose(2, 80, 80)]
    ).selectExpr("text AS raw")
    buckets = collect_sorted_tuples(
        line_grams.assign_ngram_buckets(raw_df, 0.8), "bucket"
    )
    assert len(buckets) == 2 and buckets[0] == buckets[1]


def test_simhash_matches_reference_beyond_counter_capacity(spark):
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    lengths = 1, 2, 16_383, 16_384, 70_000
    texts = [
        " ".join(map(str, range(length))).translate(digits_to_letters)
        for length in lengths
    ]
    keyed_df = documents(spark, texts).select(
        row_key("doc_id", "text").alias("key"), "text"
    )
    rows = collect_sorted_tuples(
        fingerprint_lines(keyed_df, 0.8), "place.key.id", "fingerprint"
    )
    assert [value % 2**64 for _, value in rows] == list(map(fingerprint_by_hand, texts))


def test_small_vocabulary_lines_have_distinct_simhashes(spark):
    texts = [
        " ".join(random.Random(seed).choices("abcdefgh", k=80)) for seed in range(50)
    ]
    keyed_df = documents(spark, texts).select(
        row_key("doc_id", "text").alias("key"), "text"
    )
    fingerprints = {
        value % 2**64
        for (value,) in collect_sorted_tuples(
            fingerprint_lines(keyed_df, 0.8), "fingerprint"
        )
    }
    assert (
        fingerprints == set(map(fingerprint_by_hand, texts)) and len(fingerprints) == 50
    )


def test_repetitive_lines_share_simhash_despite_changed_date_or_extra_word(spark):
    # Synthetic log lines: a pair differing by date, and pairs on either side of each repeat rate.
    texts = [f"{'retry failed again ' * 12}{year}" for year in (2019, 2024)]
    for repetitions in (2, 3, 5):
        words = [letter * repetitions for letter in "abcdefgh"] * repetitions
        texts += [" ".join(words), " ".join([*words, words[0]])]
    docs_df = documents(spark, texts)
    keyed_df = docs_df.select(row_key("doc_id", "text").alias("key"), "text")
    rows = collect_sorted_tuples(
        fingerprint_lines(keyed_df, 0.8), "place.key.id", "fingerprint"
    )
    fingerprints = [
        {value for doc_id, value in rows if doc_id == i} for i in range(len(texts))
    ]
    assert all(
        first & second for first, second in zip(fingerprints[::2], fingerprints[1::2])
    )
    assert collect_sorted_tuples(
        dedup_lines(docs_df), "doc_id", "text", "n_lines_removed"
    ) == [
        (doc_id, "", 1) if doc_id % 2 else (doc_id, text, 0)
        for doc_id, text in enumerate(texts)
    ]


def test_intermediate_results_are_cleaned_up_and_not_auto_broadcast(
    spark, monkeypatch, capsys, tmp_path
):
    def explain_and_materialize(df, *args, **kwargs):
        df.explain()
        return scratch.materialize_measuring(df, *args, **kwargs)

    monkeypatch.setattr(tables, "materialize_measuring", explain_and_materialize)
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    original_settings = spark.conf.getAll
    with spark_settings(spark, {BROADCAST_SETTING: -1}):
        result_df = dedup_lines(
            documents(spark, [generate_prose(1, 30), f"{generate_prose(1, 30)} Again."])
        )
        result_df.explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
    assert len(list(tmp_path.iterdir())) == 1
    assert spark.conf.getAll == original_settings
    assert collect_sorted_tuples(result_df, "doc_id", "n_lines_removed") == [
        (0, 0),
        (1, 1),
    ]


def test_handles_edge_case_rows(spark):
    docs_df = create_edge_case_documents(spark)
    result_df = dedup_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_lines_removed"]
    expected = [
        (doc_id, "" if doc_id == 2 else text, "kept")
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sorted(
        collect_sorted_tuples(result_df, "doc_id", "text", "cut"), key=repr
    ) == sorted(expected, key=repr)


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()

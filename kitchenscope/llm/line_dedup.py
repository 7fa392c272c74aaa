"""Corpus-wide exact and near-duplicate line removal, without Python UDFs.

Lines are normalised and bucketed together if their SimHashes are close or they share enough
characters (`line_grams`). Two lines in a bucket form an edge if their edit similarity meets the
threshold, and each connected component keeps its first occurrence.

Exact duplicates are collapsed before the candidate search, which needs only their hashes. Each line
is first compared with its bucket's pivot, the most frequent line. After that, only lines still in
different components are compared, in one of their shared buckets, so no edge is missed even though
the pairs are never materialised. Lines that quote the same passage but otherwise differ need an
all-pairs comparison; letter count, prefix and suffix filters reject most of those pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenscope.errors import InputError
from kitchenscope.functions.columns import named
from kitchenscope.llm.components import connected_components, map_to_roots
from kitchenscope.llm.line_edits import (
    letter_counts,
    passes_letter_count_filter,
    passes_prefix_filter,
    similar,
    with_length,
)
from kitchenscope.llm.line_grams import (
    assign_ngram_buckets,
    passes_length_filter,
    passes_sketch_filter,
)
from kitchenscope.llm.line_simhash import fingerprint_lines, normalize_line
from kitchenscope.llm.pigeonhole import (
    bucket_key,
    assign_masks,
    within_hamming_distance,
)
from kitchenscope.llm.tables import (
    Checkpoint,
    pack_rows,
    row_key,
    small_broadcasts,
    write_checkpoint,
    checkpoint_final_result,
    unpack_rows,
)
from kitchenscope.llm.text import let, text_or_empty

BUCKET_ROWS = 1024

# A bucket's comparisons are split across tasks, with one task per this many lines.
_BLOCK_LINES = 256


def dedup_lines(
    docs: DataFrame,
    max_distance: int = 3,
    min_similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Remove duplicate lines from each row's text and add `n_lines_removed`.

    A line is normalised to its lower-cased alphanumeric tokens, joined by spaces, and identified by
    a 64-bit hash. Two lines match if `1 - edit distance / longer length` is at least
    `min_similarity`. A match is guaranteed to be found if both lines have under 15 characters or
    their SimHashes differ in at most `max_distance` bits; otherwise recall grows with the number of
    shared n-grams. Each cluster keeps the occurrence with the smallest id, then line number.
    `bucket_rows` affects only the query plan.

    Lines without letters or digits are always kept. A null text stays null, and a text that loses
    all its lines becomes empty. Null ids sort last. Rows with the same id and text count as one
    document and get the same result. Other columns pass through, and empty input returns no rows.
    """
    if not 0 < min_similarity <= 1:
        raise InputError("the edit similarity must lie above 0 and be at most 1")
    key = row_key(id_column, text_column)
    texts = docs.select(key.alias("key"), text_or_empty(text_column).alias("text"))
    ids_are_unique = (
        docs.groupBy(named(id_column).alias("id")).count().filter("count > 1").isEmpty()
    )

    def find_removals() -> DataFrame:
        unique_texts = (
            texts
            if ids_are_unique
            else write_checkpoint(texts.dropDuplicates(["key"])).rows
        )
        return _find_lines_to_remove(
            unique_texts, max_distance, min_similarity, bucket_rows
        )

    with small_broadcasts(docs.sparkSession):
        removals = checkpoint_final_result(docs.sparkSession, find_removals).rows.hint(
            "merge"
        )

    text = F.col("row")[text_column]
    removed_indices = F.col("cut")
    deduped_text = let(
        F.split(text, "\n"), lambda lines: _join_remaining_lines(lines, removed_indices)
    )
    output_columns = {
        text_column: F.when(removed_indices.isNull(), text).otherwise(deduped_text),
        "n_lines_removed": F.coalesce(F.array_size(removed_indices), F.lit(0)).cast(
            "long"
        ),
    }
    return unpack_rows(
        pack_rows(docs, key=key).join(removals, "key", "left"), output_columns
    )


def _find_lines_to_remove(
    texts: DataFrame, radius: int, min_similarity: float, bucket_rows: int
) -> DataFrame:
    """Return the line numbers to remove, as `cut`, for each `key` that has any."""
    spark = texts.sparkSession
    raw_lines = texts.select(F.explode(F.split("text", "\n")).alias("raw"))
    ngram_buckets = checkpoint_final_result(
        spark, lambda: assign_ngram_buckets(raw_lines, min_similarity)
    ).rows
    occurrences = write_checkpoint(fingerprint_lines(texts, min_similarity)).rows
    distinct_lines = occurrences.groupBy("line", "fingerprint", "chars").agg(
        F.count("*").alias("copies"), F.min("place").alias("place")
    )
    lines = write_checkpoint(distinct_lines).rows
    simhash_members = _assign_buckets(lines, radius, bucket_rows)
    ngram_members = ngram_buckets.join(lines.drop("fingerprint"), "line").distinct()
    members = write_checkpoint(
        simhash_members.unionByName(ngram_members, allowMissingColumns=True)
    ).rows
    roots = _cluster_lines(texts, members, radius, min_similarity)

    clustered = roots.rows.select(
        F.explode(F.array("node", "root")).alias("line"), "root"
    )
    duplicates = lines.join(
        write_checkpoint(clustered.distinct()).lookup, "line", "left"
    )
    duplicates = duplicates.filter((F.col("copies") > 1) | F.col("root").isNotNull())
    clusters = duplicates.groupBy(F.coalesce("root", "line").alias("line"))
    first_occurrences = write_checkpoint(clusters.agg(F.min("place").alias("first")))
    matched = map_to_roots(occurrences, "line", roots).join(
        first_occurrences.lookup, "line"
    )
    removals = matched.filter(F.col("place") != F.col("first")).groupBy(
        F.col("place.key").alias("key")
    )
    return removals.agg(F.collect_set("place.number").alias("cut"))


def _cluster_lines(
    texts: DataFrame, members: DataFrame, radius: int, min_similarity: float
) -> Checkpoint:
    """Return the connected components of similar lines among the bucket `members`."""
    line_texts = _fetch_line_texts(texts, members)
    member_struct = F.struct(
        "weight", "copies", "line", "fingerprint", "sketch", "chars"
    )
    members = members.select("bucket", member_struct.alias("one"))

    member, pivot = F.col("one"), F.col("pivot")
    pivots = write_checkpoint(
        members.groupBy("bucket").agg(F.max("one").alias("pivot"))
    )
    non_pivots = members.join(pivots.lookup, "bucket").filter(
        member["line"] != pivot["line"]
    )
    endpoints = member["line"], pivot["line"]
    pairs = non_pivots.filter(_is_candidate_pair(member, pivot, radius, min_similarity))
    pairs = pairs.select(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    ).distinct()
    for endpoint in "ab":
        pairs = pairs.join(line_texts.toDF(endpoint, f"text_{endpoint}"), endpoint)
    edges = pairs.filter(similar(F.col("text_a"), F.col("text_b"), min_similarity))
    roots = connected_components(edges)

    non_pivots = non_pivots.select(
        "bucket", "one.*", member["line"].alias("group"), pivot["line"].alias("main")
    )
    non_pivots = map_to_roots(
        map_to_roots(non_pivots.drop("weight", "copies"), "group", roots), "main", roots
    )
    non_pivots = non_pivots.withColumn("stray", F.col("group") != F.col("main")).drop(
        "main"
    )
    non_pivots = write_checkpoint(non_pivots, strays=F.count_if("stray"))
    if not non_pivots.measures["strays"]:
        return roots
    return connected_components(
        _find_cross_group_edges(non_pivots.rows, line_texts, radius, min_similarity),
        roots,
    )


def _find_cross_group_edges(
    members: DataFrame, line_texts: DataFrame, radius: int, min_similarity: float
) -> DataFrame:
    """Find edges between groups, with at least one endpoint outside the pivot's group (`stray`).

    Texts are joined to bucket members before pairing, so non-matching pairs are never shuffled.
    """
    spark = members.sparkSession
    num_blocks = F.ceil(F.sqrt(F.count_if("stray") * F.count("*")) / _BLOCK_LINES)
    num_blocks = F.least(
        num_blocks, F.lit(spark.sparkContext.defaultParallelism)
    ).alias("blocks")
    unresolved = write_checkpoint(
        members.groupBy("bucket").agg(num_blocks).filter(F.col("blocks") > 0)
    )
    # Whether two lines are a candidate pair depends on these columns, not on the bucket.
    buckets = F.collect_list("bucket").over(
        Window.partitionBy("line", "fingerprint", "sketch")
    )
    line_texts = line_texts.withColumn("letters", letter_counts(F.col("text")))
    members = members.join(unresolved.lookup, "bucket").join(line_texts, "line")
    members = members.withColumn("buckets", F.sort_array(buckets))

    def build_join_side(df: DataFrame, block: Column, alias: str) -> DataFrame:
        # Set the partition count explicitly; Spark would size tasks by bytes, not by pair count.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        member_struct = F.struct(
            "group",
            "stray",
            "fingerprint",
            "sketch",
            "chars",
            "letters",
            "buckets",
            "text",
        )
        df = df.select("bucket", block.alias("block"), member_struct.alias(alias))
        return df.repartition(num_partitions, "bucket", "block")

    all_members = build_join_side(
        members, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "one"
    )
    unmatched_members = build_join_side(
        members.filter("stray"), F.pmod("line", "blocks"), "other"
    )
    left, right = F.col("one"), F.col("other")
    should_compare = (
        (~left["stray"] | (left["group"] < right["group"]))
        & _is_candidate_pair(left, right, radius, min_similarity)
        & passes_letter_count_filter(left["letters"], right["letters"], min_similarity)
        & (_meeting_place(left, right) == F.col("bucket"))
        & passes_prefix_filter(left["text"], right["text"], min_similarity)
    )
    is_match = F.when(
        should_compare, similar(left["text"], right["text"], min_similarity)
    )
    edges = all_members.join(unmatched_members, ["bucket", "block"]).filter(is_match)
    return edges.select(left["group"].alias("a"), right["group"].alias("b")).distinct()


def _meeting_place(first: Column, second: Column) -> Column:
    """Pick one of the sorted `buckets` two lines share, varying by pair to balance the load."""
    pair_hash = first["group"].bitwiseXOR(second["group"])
    shared_buckets = F.array_intersect(first["buckets"], second["buckets"])
    return let(
        shared_buckets,
        lambda buckets: F.get(buckets, F.pmod(pair_hash, F.size(buckets)).cast("int")),
    )


def _is_candidate_pair(
    first: Column, second: Column, radius: int, min_similarity: float
) -> Column:
    is_close = F.coalesce(
        within_hamming_distance(radius, first["fingerprint"], second["fingerprint"]),
        passes_sketch_filter(first["sketch"], second["sketch"]),
    )
    return (
        passes_length_filter(first["chars"], second["chars"], min_similarity) & is_close
    )


def _assign_buckets(lines: DataFrame, radius: int, bucket_rows: int) -> DataFrame:
    """Assign a `bucket` to lines with a SimHash neighbour; `weight` is the fingerprint's frequency."""
    fingerprints = write_checkpoint(
        lines.groupBy("fingerprint").agg(
            F.count("*").alias("spellings"), F.sum("copies").alias("weight")
        )
    )
    entries = assign_masks(fingerprints, radius, bucket_rows, agreeing=2)
    left = F.col("own.fingerprint")
    right = F.col("partner.fingerprint")
    same_bucket = bucket_key(F.col("own.mask"), left) == bucket_key(
        F.col("partner.mask"), right
    )
    is_close = (
        same_bucket & (left != right) & within_hamming_distance(radius, left, right)
    )
    near_matches = entries.alias("own").join(
        entries.alias("partner"), is_close, "left_semi"
    )
    fingerprint = F.col("fingerprint")
    bucket = bucket_key(F.col("mask"), fingerprint)
    # Distinct lines with identical fingerprints share a bucket under the all-ones mask.
    exact_matches = fingerprints.rows.filter(F.col("spellings") > 1).select(
        fingerprint, F.lit(-1).cast("long")
    )
    candidates = write_checkpoint(
        near_matches.union(exact_matches).select(bucket.alias("bucket"), fingerprint)
    )
    weighted = write_checkpoint(
        fingerprints.rows.join(candidates.lookup, "fingerprint").drop("spellings")
    )
    return lines.join(weighted.lookup, "fingerprint")


def _fetch_line_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Look up each `line` by its `place` and return its `text`, a struct of `normal` and `chars`."""
    positions = members.select("line", "place.*").distinct().groupBy("key")
    positions = positions.agg(
        F.collect_list(F.struct("line", "number")).alias("places")
    )
    matched_texts = texts.join(positions.hint("merge"), "key")
    # Use a generator so each text is split once, not once per position.
    split_texts = matched_texts.select(
        "places", F.explode(F.array(F.split("text", "\n"))).alias("parts")
    )
    normalized = F.explode(F.array(normalize_line(F.get("parts", "number"))))
    lines = split_texts.select("parts", F.inline("places")).select(
        "line", normalized.alias("normal")
    )
    return write_checkpoint(
        lines.select("line", with_length(F.col("normal")).alias("text"))
    ).rows


def _join_remaining_lines(lines: Column, removed_indices: Column) -> Column:
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
    )
    return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

"""Character-level bucketing of similar lines, independent of their SimHash distance.

Changing one word flips many bits of a short line's SimHash, and a Hamming radius that wide would
admit unrelated lines, so lines are also bucketed by their characters. A short line gets one bucket
per deletion variant within its allowed edit distance, which misses no pairs. A longer line gets one
bucket per LSH band of its n-gram MinHashes. This is probabilistic: localised edits almost never
cause a missed pair, but edits spread across the line can.
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenscope.functions.columns import sum_columns
from kitchenscope.llm.line_simhash import has_min_alphanumerics, normalize_line
from kitchenscope.llm.tables import write_checkpoint


class _MinHashConfig(NamedTuple):
    """MinHash LSH settings for pairs whose longer line has at least `chars` characters.

    MinHashes are computed over the n-grams whose hash is a multiple of `one_in`. A candidate pair
    must match on one band, whose offsets are one of `shapes`, and on `agreeing` MinHashes in total.
    """

    chars: int
    gram_bytes: int
    one_in: int
    shapes: tuple[tuple[int, ...], ...]
    agreeing: int


# Long lines share short n-grams by chance, and a few edits change every long n-gram of a short line.
_MINHASH_CONFIGS = (
    _MinHashConfig(15, 4, 1, ((0, 1, 3), (0, 4, 9), (0, 6, 13)), 9),
    _MinHashConfig(40, 8, 1, ((0, 1),), 6),
    _MinHashConfig(120, 10, 2, ((0, 1),), 5),
    _MinHashConfig(300, 12, 4, ((0, 1),), 5),
)
_PREFIX_NGRAMS = 12

# A sketch packs one byte of each MinHash into lanes with one spare carry bit.
_PARTS, _LANES, _LANE_BITS = 5, 7, 9
_LANE_ONES = sum(1 << lane * _LANE_BITS for lane in range(_LANES))
_NUM_MINHASHES = _PARTS * _LANES
_SKETCH_COLUMNS = [*(f"part_{i}" for i in range(_PARTS)), "agreeing"]

# Each MinHash is the minimum of the hashes XOR a salt. Evenly spread salts favour different n-grams.
_SALTS = [(i * 0x9E37_79B1 + 1) % 2**32 - 2**31 for i in range(_NUM_MINHASHES)]

# Bands are shuffled in batches to limit how much shuffle data is on disk at once. Each batch is a
# separate job, so a small corpus uses fewer.
_MAX_TURNS, _LINES_PER_TURN = 12, 2**13


def max_edit_distance(chars: Column, min_similarity: float) -> Column:
    """Return the edit limit when the longer line has length `chars`; the epsilon absorbs rounding."""
    return F.floor(chars * (1 - min_similarity) + 1e-6).cast("int")


def passes_length_filter(
    first: Column, second: Column, min_similarity: float
) -> Column:
    """Check whether lines of these two lengths can reach `min_similarity`."""
    return F.abs(first - second) <= max_edit_distance(
        F.greatest(first, second), min_similarity
    )


def passes_sketch_filter(first: Column, second: Column) -> Column:
    """Check whether two lines in a bucket share enough MinHashes. Lines without a sketch pass."""
    diffs = (first[i].bitwiseXOR(second[i]) for i in range(_PARTS))
    carries = ((diff + 0xFF * _LANE_ONES).bitwiseAND(_LANE_ONES << 8) for diff in diffs)
    # Both lines have the same threshold. Reading it from both lets a self-join reuse one shuffle.
    min_matches = F.least(first[_PARTS], second[_PARTS])
    return first.isNull() | (
        _NUM_MINHASHES - sum_columns(map(F.bit_count, carries)) >= min_matches
    )


def assign_ngram_buckets(raw_lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return each `line` that shares a `bucket` with another. The `raw` column may have duplicates.

    `sketch` is the input to `passes_sketch_filter`. No two buckets hold the same lines at the same
    scale.
    """
    minhashes = write_checkpoint(
        _compute_minhashes(_normalize_lines(raw_lines), min_similarity).withColumns(
            _build_sketch_columns()
        )
    )
    is_candidate = (
        (F.col("own.bucket") == F.col("partner.bucket"))
        & (F.col("own.line") != F.col("partner.line"))
        & passes_length_filter(
            F.col("own.chars"), F.col("partner.chars"), min_similarity
        )
        & passes_sketch_filter(_sketch_array("own"), _sketch_array("partner"))
    )
    short_lines = _normalize_lines(
        raw_lines.filter(
            ~has_min_alphanumerics(F.col("raw"), _MINHASH_CONFIGS[0].chars)
        )
    )
    null_sketch = F.lit(None).cast("array<bigint>")
    checkpoints = [
        write_checkpoint(
            _get_candidate_buckets(
                _build_deletion_buckets(short_lines, min_similarity).withColumn(
                    "sketch", null_sketch
                )
            )
        )
    ]
    num_batches = min(math.ceil(minhashes.count / _LINES_PER_TURN), _MAX_TURNS)
    for batch in range(num_batches):
        entries = _build_lsh_buckets(
            minhashes.rows, range(batch, _NUM_MINHASHES, num_batches)
        ).hint("merge")
        candidates = entries.alias("own").join(
            entries.alias("partner"), is_candidate, "left_semi"
        )
        checkpoints.append(
            write_checkpoint(
                _get_candidate_buckets(
                    candidates.withColumn("sketch", _sketch_array("own"))
                )
            )
        )
    return reduce(
        DataFrame.union, (checkpoint.rows for checkpoint in checkpoints)
    ).distinct()


def _normalize_lines(raw_lines: DataFrame) -> DataFrame:
    normalized = F.explode(F.array(normalize_line(F.col("raw")))).alias("normal")
    lines = raw_lines.select(normalized).filter(F.col("normal") != "")
    return lines.withColumns(
        {"line": F.xxhash64("normal"), "chars": F.length("normal")}
    )


def _get_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Drop singleton buckets and re-key the rest by a hash of their members.

    Similar lines share many buckets with identical members, which all get the same key.
    """
    bucket_window = Window.partitionBy("bucket")
    bucket_id = (
        F.bit_xor(F.xxhash64("line", "sketch")).over(bucket_window).alias("bucket")
    )
    rekeyed = entries.select(
        bucket_id, "line", "sketch", F.count("*").over(bucket_window).alias("size")
    )
    return rekeyed.filter(F.col("size") > 1).drop("size")


def _build_deletion_buckets(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Build a `bucket` per deletion variant of each short `line`; similar lines always share one."""

    def generate_deletions(text: Column) -> Column:
        positions = F.sequence(F.lit(0), F.length(text))
        return F.transform(
            positions, lambda i: F.concat(F.left(text, i), F.substr(text, i + 2))
        )

    variants = F.aggregate(
        F.array_repeat(F.lit(0), max_edit_distance(F.col("chars"), min_similarity)),
        F.array("normal").cast("array<string>"),
        lambda acc, _: F.array_distinct(
            F.flatten(F.transform(acc, generate_deletions))
        ),
    )
    short_lines = lines.filter(F.col("chars") < _MINHASH_CONFIGS[0].chars).distinct()
    short_lines = short_lines.select("line", F.explode(variants).alias("rest"))
    return short_lines.select(F.xxhash64("rest").alias("bucket"), "line")


def _compute_minhashes(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Compute each `line`'s MinHashes at its own `scale` and those of longer lines it could match."""
    chars, scales = F.col("chars"), []
    for i, config in enumerate(_MINHASH_CONFIGS):
        in_range = chars >= config.chars - max_edit_distance(
            F.lit(config.chars), min_similarity
        )
        if config is not _MINHASH_CONFIGS[-1]:
            in_range &= chars < _MINHASH_CONFIGS[i + 1].chars
        scales.append(F.when(in_range, i))
    lines = lines.withColumn("scale", F.explode(F.array(*scales))).dropna(
        subset="scale"
    )
    width = F.lit([config.gram_bytes for config in _MINHASH_CONFIGS])[F.col("scale")]
    sample_modulus = F.lit([config.one_in for config in _MINHASH_CONFIGS])[
        F.col("scale")
    ]
    # Unlike characters, bytes can be indexed in constant time.
    padded = F.concat(F.lit(" "), "normal", F.lit(" ")).cast("binary")
    # A generator evaluates these once per line; a projection would evaluate them once per n-gram.
    generator = F.inline(
        F.array(F.struct("line", "scale", "chars", width, sample_modulus, padded))
    )
    lines = lines.select(
        generator.alias("line", "scale", "chars", "width", "one_in", "bytes")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.length("bytes") - F.col("width") + 1, F.lit(1))
    )
    ngrams = lines.withColumn("start", F.explode(starts))
    ngrams = ngrams.withColumn("gram", F.expr("hash(substring(bytes, start, width))"))
    # Sampling may select no n-grams from a repetitive line, so always keep the leading ones.
    ngrams = ngrams.filter(
        (F.col("gram") % F.col("one_in") == 0) | (F.col("start") <= _PREFIX_NGRAMS)
    )
    minhashes = (
        F.expr(f"min(gram ^ {salt}) AS min_{i}") for i, salt in enumerate(_SALTS)
    )
    return ngrams.groupBy("line", "scale", "chars").agg(*minhashes)


def _build_lsh_buckets(minhashes: DataFrame, band_starts: range) -> DataFrame:
    """Return each line's `bucket` and sketch columns for the bands that begin at `band_starts`.

    Each MinHash has its own column, so those used only by other bands are pruned.
    """

    def hash_bands(config: _MinHashConfig) -> Column:
        bands = (
            ", ".join(f"min_{(start + offset) % _NUM_MINHASHES}" for offset in shape)
            for shape in config.shapes
            for start in band_starts
        )
        return F.array(*(F.expr(f"xxhash64(scale, {band})") for band in bands))

    scale_cases = (
        F.when(F.col("scale") == i, hash_bands(config))
        for i, config in enumerate(_MINHASH_CONFIGS)
    )
    bucket = F.explode(F.coalesce(*scale_cases))
    return minhashes.select("line", "chars", *_SKETCH_COLUMNS, bucket.alias("bucket"))


def _build_sketch_columns() -> dict[str, Column]:
    """Build the sketch columns: the packed MinHash bytes, then the required number of matches."""

    def pack_part(part_index: int) -> Column:
        lanes = (
            f"shiftleft(bigint(min_{part_index * _LANES + lane} & 255), {lane * _LANE_BITS})"
            for lane in range(_LANES)
        )
        return F.expr(" | ".join(lanes))

    min_matches = F.lit([config.agreeing for config in _MINHASH_CONFIGS])[
        F.col("scale")
    ]
    return dict(zip(_SKETCH_COLUMNS, [*map(pack_part, range(_PARTS)), min_matches]))


def _sketch_array(table_alias: str) -> Column:
    return F.array(*(f"{table_alias}.{name}" for name in _SKETCH_COLUMNS))

"""SimHash fingerprints for every line of a corpus, using column expressions that support codegen.

Counting the set bits at each of 64 positions separately would be slow. Instead, one addition counts
many positions at once, each in its own lane of a 64-bit integer (SWAR): first in 4-bit lanes over a
few words, then in 16-bit lanes over the whole line.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenscope.functions.columns import sum_columns
from kitchenscope.llm.pigeonhole import BITS
from kitchenscope.llm.text import let

_WORD_CHARS = r"\p{L}\p{M}\p{N}"
# Matching many words at once is cheaper than one match per word; the bound limits regex stack depth.
_SPACED_WORDS = f"[{_WORD_CHARS}]++(?: [{_WORD_CHARS}]++){{0,32}}+"
_FIVE_WORDS = r"(?<![^ ])(?=([^ ]++(?: [^ ]++){4}))[^ ]++"

# Lane width, mask of each lane's lowest bit, and the maximum word count per lane.
_NARROW_BITS = 4
_NARROW_ONES = 0x1111_1111_1111_1111
_NARROW_LIMIT = 2**3 - 1
_WIDE_BITS = 16
_WIDE_ONES = 0x0001_0001_0001_0001
_WIDE_LIMIT = 2**14 - 1


def normalize_line(line: Column) -> Column:
    """Normalise a line to its lower-cased alphanumeric tokens, joined by spaces."""
    return F.array_join(
        F.regexp_extract_all(F.lower(line), F.lit(_SPACED_WORDS), 0), " "
    )


def has_min_alphanumerics(line: Column, count: int) -> Column:
    """Check whether a line has at least `count` letters and digits, scanning only as far as needed."""
    return line.rlike(rf"\A(?:[^{_WORD_CHARS}]*+[{_WORD_CHARS}]){{{count}}}")


def fingerprint_lines(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Return the `place` and `fingerprint` of each line that contains words.

    `texts` must have distinct rows of `key` and `text`. `line` and `chars` are the hash and length
    of the normalised line. The SimHash is computed over its distinct words. Digits are ignored when
    there are too few to push the similarity below the threshold, so lines that differ only in a date
    or counter always share a bucket.

    A line whose words occur over five times on average is hashed by its five-word shingles instead,
    or it would collide with every line of the same vocabulary; shingles ignore the same digits. A
    line whose average is over two and up to five gets a row for each fingerprint, so it can match
    similar lines of both kinds.
    """
    raw_lines = texts.select(
        "key.*", F.posexplode(F.split("text", "\n")).alias("number", "raw")
    )
    position_columns = raw_lines.columns[:-1]
    # Use a generator so later steps cannot re-evaluate the column, as they might a projection.
    lines = raw_lines.select(
        *position_columns,
        F.explode(F.array(normalize_line(F.col("raw")))).alias("normal"),
    )
    lines = lines.filter(F.col("normal") != "").withColumn(
        "words", F.split("normal", " ")
    )
    without_digits = F.regexp_replace("normal", "[0-9]+", "")
    length = F.length("normal")
    has_few_digits = F.col("normal").rlike(r"\A[^0-9]*+.") & (
        F.length(without_digits) >= min_similarity * length
    )
    tokens = F.when(has_few_digits, F.split(without_digits, " ")).otherwise(
        F.col("words")
    )
    lines = lines.withColumn("distinct", F.explode(F.array(F.array_distinct(tokens))))
    avg_frequency = F.size("words") / F.size("distinct")
    shingle_flags = F.when(avg_frequency <= 2, F.lit([False])).when(
        avg_frequency <= 5, F.lit([False, True])
    )
    lines = lines.withColumn(
        "by_runs", F.explode(shingle_flags.otherwise(F.lit([True])))
    )
    nonempty_tokens = F.array_remove(tokens, "")
    shingles = F.array_distinct(
        F.regexp_extract_all(F.array_join(nonempty_tokens, " "), F.lit(_FIVE_WORDS), 1)
    )
    features = F.when(
        F.col("by_runs") & (F.size(nonempty_tokens) >= 5), shingles
    ).otherwise(F.col("distinct"))
    line_fields = F.inline(F.array(F.struct(F.xxhash64("normal"), length, features)))
    fingerprints = _compute_simhashes(
        lines.select(
            *position_columns, "by_runs", line_fields.alias("line", "chars", "words")
        )
    )
    key = F.struct(*position_columns[:-1]).alias("key")
    return fingerprints.select(
        F.struct(key, "number").alias("place"), "line", "chars", "fingerprint"
    )


def _compute_simhashes(lines: DataFrame) -> DataFrame:
    """Replace the last column, `words`, with its SimHash `fingerprint`."""
    group_columns = lines.columns[:-1]
    num_words = F.size("words")
    chunk_starts = F.explode(F.sequence(F.lit(0), num_words - 1, F.lit(_NARROW_LIMIT)))
    # A line that would overflow the lanes is hashed bit by bit, and the result counted as one hash.
    is_too_long = num_words > _WIDE_LIMIT
    chunks = lines.select(
        *group_columns,
        F.when(is_too_long, _simhash_bit_by_bit(F.col("words"))).alias("ready"),
        F.when(is_too_long, F.array(F.lit("")))
        .otherwise(F.col("words"))
        .alias("words"),
    ).withColumn("start", chunk_starts)

    num_remaining = num_words - F.col("start")
    hashes = {
        f"hash_{i}": F.when(num_remaining <= i, 0).otherwise(
            F.coalesce("ready", F.xxhash64(F.get("words", F.col("start") + i)))
        )
        for i in range(_NARROW_LIMIT)
    }
    narrow_counts = {
        f"narrow_{i}": sum_columns(
            F.shiftright(name, i).bitwiseAND(_NARROW_ONES) for name in hashes
        )
        for i in range(_NARROW_BITS)
    }
    chunks = chunks.withColumns({**hashes, "size": num_words}).withColumns(
        narrow_counts
    )

    def majority_vote(bit: int) -> Column:
        """Set `bit` in each wide lane if it is set in over half of the word hashes."""
        lanes = F.shiftright(f"narrow_{bit % _NARROW_BITS}", bit - bit % _NARROW_BITS)
        counts = F.sum(lanes.bitwiseAND(_WIDE_ONES * _NARROW_LIMIT))
        biased = counts + (_WIDE_LIMIT - F.shiftright(F.max("size"), 1)) * _WIDE_ONES
        majority_bits = F.shiftright(biased, _WIDE_LIMIT.bit_length()).bitwiseAND(
            _WIDE_ONES
        )
        return F.shiftleft(majority_bits, bit)

    simhash = reduce(
        lambda acc, bits: acc.bitwiseOR(bits), map(majority_vote, range(_WIDE_BITS))
    )
    return chunks.groupBy(*group_columns).agg(simhash.alias("fingerprint"))


def _simhash_bit_by_bit(words: Column) -> Column:
    def majority_vote(hashes: Column) -> Column:
        def append_bit(high_bits: Column, bit: Column) -> Column:
            num_ones = F.size(F.filter(hashes, lambda value: F.getbit(value, bit) == 1))
            return F.shiftleft(high_bits, 1).bitwiseOR(
                (num_ones > F.size(hashes) / 2).cast("long")
            )

        return F.aggregate(
            F.sequence(F.lit(BITS - 1), F.lit(0)), F.lit(0).cast("long"), append_bit
        )

    return let(F.transform(words, lambda word: F.xxhash64(word)), majority_vote)

"""Edit similarity checks for pairs of lines. A line is a struct of `normal` and its length, `chars`.

Edit distance is quadratic in the line length. Cheaper upper and lower bounds decide most pairs, so
the result is exact even though the full distance is rarely computed.
"""

from collections.abc import Callable
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from kitchenscope.functions.columns import sum_columns
from kitchenscope.llm.line_grams import max_edit_distance
from kitchenscope.llm.text import let, total

# Up to this length, the exact edit distance is cheaper than its bounds.
_SHORT_CHARS = 96

# Above this length, the linear-time bounds run first, even for pairs unlikely to match.
_LONG_CHARS = 2048

# Very long lines are first compared in chunks of this length.
_CHUNK_CHARS = 512

# Anchor length, stride and maximum gap. A longer segment between anchors counts as fully edited.
_ANCHOR_CHARS = 8
_ANCHOR_STEP = 16
_ANCHOR_GAP = 128

_COUNTED_CHARS = [" ", *ascii_lowercase]


def with_length(normalized: Column) -> Column:
    """Wrap a normalised line and its length in the struct that this module compares."""
    return F.struct(normalized.alias("normal"), F.length(normalized).alias("chars"))


def letter_counts(line: Column) -> Column:
    """Return a line's length and its counts of spaces, each ASCII letter and all other characters."""
    normalized, length = line["normal"], line["chars"]
    counts = F.transform(
        F.lit(_COUNTED_CHARS),
        lambda letter: F.octet_length(normalized)
        - F.octet_length(F.replace(normalized, letter)),
    )
    return let(
        counts,
        lambda values: F.concat(
            F.array(length), values, F.array(length - total(values))
        ),
    )


def passes_letter_count_filter(
    first: Column, second: Column, min_similarity: float
) -> Column:
    """Compare `letter_counts`. Similar lines always pass: an edit changes at most two counts by one."""
    l1_distance = sum_columns(
        F.abs(first[i] - second[i]) for i in range(len(_COUNTED_CHARS) + 2)
    )
    return l1_distance <= 2 * max_edit_distance(
        F.greatest(first[0], second[0]), min_similarity
    )


def passes_prefix_filter(
    first: Column, second: Column, min_similarity: float
) -> Column:
    """Cheaply reject unlikely pairs by their prefixes. Similar lines always pass."""
    max_length = F.greatest(first["chars"], second["chars"])
    prefixes = [F.substring_index(line["normal"], " ", 3) for line in (first, second)]
    return (
        (max_length > _LONG_CHARS)
        | (prefixes[0] == prefixes[1])
        | _passes_affix_filter(
            F.left, first, second, max_edit_distance(max_length, min_similarity)
        )
    )


def similar(first: Column, second: Column, min_similarity: float) -> Column:
    """Check exactly whether the edit similarity of two lines is at least `min_similarity`.

    Short lines are compared directly. Longer ones are stripped of common leading and trailing
    words. Word, chunk and anchor alignments then accept most matches, and prefix and suffix filters
    reject most other pairs. Chunks are tried only where they are cheaper than the exact check; in
    that case the exact check first runs with a quarter of the allowed edits.
    """
    max_length = F.greatest(first["chars"], second["chars"])
    first, second = first["normal"], second["normal"]
    max_edits = max_edit_distance(max_length, min_similarity)

    def strip_prefix_and_reverse(pair: Column) -> Column:
        matches = F.zip_with(
            pair[0], pair[1], lambda left, right: left.eqNullSafe(right)
        )
        start = F.greatest(F.array_position(matches, False), F.lit(1)).cast("int")
        return F.transform(
            pair, lambda words: F.reverse(F.slice(words, start, F.size(words)))
        )

    def is_within_max_edits(trimmed: Column) -> Column:
        word_edits = total(F.zip_with(trimmed[0], trimmed[1], _edit_distance))
        texts = F.transform(trimmed, lambda words: with_length(F.array_join(words, "")))
        return (word_edits <= max_edits) | let(
            texts, lambda pair: _within(pair[0], pair[1], max_edits)
        )

    tokens = F.array(
        *(F.split(F.concat(line, F.lit(" ")), "(?<= )") for line in (first, second))
    )
    staged_check = let(
        let(let(tokens, strip_prefix_and_reverse), strip_prefix_and_reverse),
        is_within_max_edits,
    )
    return F.when(
        max_length <= _SHORT_CHARS, _at_most(first, second, max_edits)
    ).otherwise(staged_check)


def _within(first: Column, second: Column, max_edits: Column) -> Column:
    """Check whether the edit distance is at most `max_edits`, using bounds where they suffice."""
    affix_checks = [
        _passes_affix_filter(end, first, second, max_edits) for end in (F.right, F.left)
    ]
    first, second = first["normal"], second["normal"]
    chunk_pattern = F.lit(f".{{1,{_CHUNK_CHARS}}}")
    is_long = max_edits > _CHUNK_CHARS
    chunks = (F.regexp_extract_all(text, chunk_pattern, 0) for text in (first, second))
    within_tight_limit = is_long & _at_most(first, second, F.shiftright(max_edits, 2))
    return (
        (is_long & (total(F.zip_with(*chunks, _edit_distance)) <= max_edits))
        | _is_similar_by_anchors(first, second, max_edits)
        | (
            affix_checks[0]
            & affix_checks[1]
            & (within_tight_limit | _at_most(first, second, max_edits))
        )
    )


def _at_most(first: Column, second: Column, edits: Column) -> Column:
    return F.call_function("levenshtein", first, second, edits) >= 0


def _edit_distance(first: Column, second: Column) -> Column:
    edits = F.levenshtein(F.coalesce(first, F.lit("")), F.coalesce(second, F.lit("")))
    return F.when(first == second, 0).otherwise(edits)


def _is_similar_by_anchors(first: Column, second: Column, max_edits: Column) -> Column:
    """Check `max_edits` against an upper bound that realigns after inserted or deleted words.

    Both texts are split wherever an anchor, a short substring of the first, is found in the second,
    and the segments' edit distances are summed. Any split gives a valid upper bound; a spurious
    anchor match only loosens it.
    """

    def make_state(
        left: Column, right: Column, offset: Column, edits: Column
    ) -> Column:
        fields = {"own": left, "other": right, "passed": offset, "edits": edits}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def count_segment_edits(left: Column, right: Column) -> Column:
        max_length = F.greatest(F.length(left), F.length(right))
        return F.when(max_length > _ANCHOR_GAP, max_length).otherwise(
            _edit_distance(left, right)
        )

    def advance(state: Column, _: Column) -> Column:
        left = state["own"]
        right = state["other"]
        offset = state["passed"] + _ANCHOR_STEP

        def consume_segments(segments: Column) -> Column:
            edits = state["edits"] + count_segment_edits(segments[0], segments[1])
            return make_state(
                _strip_prefix(left, segments[0]),
                _strip_prefix(right, segments[1]),
                F.lit(0),
                edits,
            )

        def split_at_anchor(anchor_pos: Column) -> Column:
            segments = F.array(F.left(left, offset), F.left(right, anchor_pos - 1))
            no_match_state = make_state(left, right, offset, state["edits"])
            return F.when(anchor_pos > 0, let(segments, consume_segments)).otherwise(
                no_match_state
            )

        search_window = F.left(right, offset + F.shiftright(offset, 1) + _ANCHOR_STEP)
        anchor_pos = F.instr(
            search_window, F.substring(left, offset + 1, _ANCHOR_CHARS)
        )
        should_stop = (state["edits"] > max_edits) | (
            offset > F.greatest(max_edits, F.lit(_ANCHOR_GAP))
        )
        return F.when(should_stop, state).otherwise(let(anchor_pos, split_at_anchor))

    return F.aggregate(
        F.array_repeat(F.lit(0), (F.length(first) / _ANCHOR_STEP).cast("int")),
        make_state(first, second, F.lit(0), F.lit(0)),
        advance,
        lambda state: state["edits"] + count_segment_edits(state["own"], state["other"])
        <= max_edits,
    )


def _strip_prefix(text: Column, prefix: Column) -> Column:
    """Remove `prefix` from `text`, slicing by bytes to avoid counting characters."""
    return F.substr(text.cast("binary"), F.octet_length(prefix) + 1).cast("string")


def _passes_affix_filter(
    end: Callable[..., Column], first: Column, second: Column, max_edits: Column
) -> Column:
    """Reject a pair only if its prefixes (`F.left`) or suffixes (`F.right`) exceed `max_edits`.

    Trimming the same number of characters from both lines never increases their distance. The
    affixes are long enough for unrelated prose to exceed the limit, at a fraction of the cost of
    comparing the full lines.
    """
    min_length = F.least(first["chars"], second["chars"])
    length_diff = F.abs(first["chars"] - second["chars"])
    trim_length = min_length - (1.6 * max_edits - 1.3 * length_diff).cast("int")
    affixes = (
        end(line["normal"], line["chars"] - trim_length) for line in (first, second)
    )
    return (trim_length <= 0) | (F.levenshtein(*affixes) <= max_edits)

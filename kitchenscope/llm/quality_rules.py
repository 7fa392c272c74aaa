"""Quality filtering by weak supervision. No Python runs on the rows.

Each rule votes for a text, against it, or abstains. How far each rule can be trusted is estimated
without labels, by expectation-maximisation on how the rules agree over the whole corpus (Dawid and
Skene, 1979). A text is then judged by its posterior probability of being good, so that one
unreliable rule cannot reject it as it could if all rules had to pass.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenscope.errors import InputError
from kitchenscope.functions.columns import sum_columns
from kitchenscope.llm.tables import pack_rows, row_key, write_checkpoint, unpack_rows
from kitchenscope.llm.text import SPACE, WORD, let, matches, text_or_empty, total, words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

_TERMINAL_PUNCTUATION = '.!?…。！？"”»)'

# The model is fitted on one count per pattern of votes, of which there are at most 3^12.
MAX_RULES = 12

# Rules start out as this accurate on good and on bad texts, and that belief weighs as much as this
# share of the corpus. It keeps a corpus without junk from being split in two all the same.
_ASSUMED_ON_GOOD, _ASSUMED_ON_BAD = 0.95, 0.5
_PRIOR_WEIGHT = 0.01
# Junk is of many kinds and a rule sees only some. Without these limits on its accuracy there, the
# model can take one kind for all of it.
_LEAST_ON_BAD, _MOST_ON_BAD = 0.25, 0.75
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class Rule:
    """A vote on the ratio of two measures: for at `good` or better, against at `bad` or worse.

    The rule abstains in between, and where the denominator is below `min_evidence`.
    """

    name: str
    numerator: str
    denominator: str
    good: float
    bad: float
    min_evidence: int = 1

    def vote(self) -> Column:
        """1, -1 or 0, from the columns of `measure`."""
        sign = 1 if self.good > self.bad else -1
        ratio = sign * F.try_divide(self.numerator, self.denominator)
        return (
            F.when(F.col(self.denominator) < self.min_evidence, 0)
            .when(ratio >= sign * self.good, 1)
            .when(ratio <= sign * self.bad, -1)
            .otherwise(0)
        )


RULES = (
    Rule("few_symbols", "n_symbols", "n_words", good=0.03, bad=0.1),
    Rule("mostly_letters", "n_non_letters", "word_chars", good=0.1, bad=0.25),
    Rule("words_have_letters", "n_letterless_words", "n_words", good=0.1, bad=0.25),
    Rule("not_shouting", "n_capitals", "word_chars", good=0.15, bad=0.4),
    Rule("ordinary_word_length", "word_chars", "n_words", good=7, bad=10),
    Rule(
        "has_function_words",
        "n_short_words",
        "n_words",
        good=0.15,
        bad=0.07,
        min_evidence=25,
    ),
    Rule(
        "has_sentences",
        "n_sentence_ends",
        "n_words",
        good=0.02,
        bad=0.005,
        min_evidence=25,
    ),
    Rule(
        "lines_are_finished",
        "n_finished_lines",
        "n_lines",
        good=0.7,
        bad=0.3,
        min_evidence=2,
    ),
    Rule(
        "few_repeated_lines",
        "n_dup_lines",
        "n_lines",
        good=0.1,
        bad=0.4,
        min_evidence=3,
    ),
    Rule("few_repeated_passages", "n_repeat_words", "n_words", good=0.1, bad=0.3),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good texts, and per rule the share of right votes on good and on bad texts."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    @classmethod
    def fit(cls, patterns: Mapping[tuple[int, ...], int], rules: int) -> "LabelModel":
        """Run expectation-maximisation on the number of texts per pattern of votes."""
        model = cls(0.5, (_ASSUMED_ON_GOOD,) * rules, (_ASSUMED_ON_BAD,) * rules)
        texts = sum(patterns.values())
        shares = [(votes, count / texts) for votes, count in sorted(patterns.items())]
        for _ in range(_MAX_ITERATIONS):
            before, model = model, model._improved(shares)
            if math.dist(before._numbers(), model._numbers()) < 1e-7:
                break
        return model

    def probability(self, votes: Sequence[Column]) -> Column:
        """The posterior probability that a text with these votes is good."""
        terms = [
            F.when(vote == 1, evidence[1]).when(vote == -1, evidence[-1]).otherwise(0.0)
            for vote, evidence in zip(votes, self._evidence(), strict=True)
        ]
        return 1 / (1 + F.exp(-sum_columns(terms) - self._prior_odds()))

    def _numbers(self) -> tuple[float, ...]:
        return self.good_share, *self.on_good, *self.on_bad

    def _prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self) -> list[dict[int, float]]:
        """The log odds that each vote adds. A rule that is worse than chance is ignored."""
        return [
            {
                1: max(math.log(good / (1 - bad)), 0),
                0: 0,
                -1: min(math.log((1 - good) / bad), 0),
            }
            for good, bad in zip(self.on_good, self.on_bad, strict=True)
        ]

    def _improved(
        self, shares: Sequence[tuple[tuple[int, ...], float]]
    ) -> "LabelModel":
        evidence, good, bad = self._evidence(), [], []
        for votes, share in shares:
            odds = self._prior_odds() + sum(
                rule[vote] for rule, vote in zip(evidence, votes)
            )
            good.append((votes, share / (1 + math.exp(-odds))))
            bad.append((votes, share / (1 + math.exp(odds))))

        def accuracy(texts: list, rule: int, right_vote: int, assumed: float) -> float:
            right = sum(share for votes, share in texts if votes[rule] == right_vote)
            cast = sum(share for votes, share in texts if votes[rule])
            return (right + _PRIOR_WEIGHT * assumed) / (cast + _PRIOR_WEIGHT)

        on_bad = (
            accuracy(bad, rule, -1, _ASSUMED_ON_BAD) for rule in range(len(evidence))
        )
        return LabelModel(
            (sum(share for _, share in good) + _PRIOR_WEIGHT) / (1 + 2 * _PRIOR_WEIGHT),
            tuple(
                accuracy(good, rule, 1, _ASSUMED_ON_GOOD)
                for rule in range(len(evidence))
            ),
            tuple(min(max(share, _LEAST_ON_BAD), _MOST_ON_BAD) for share in on_bad),
        )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per row: its id, the fields of `measure`, `base_failed`, `votes`, `probability` and `kept`.

    A text with under ten words, or with over a fifth of them in repeated passages, fails whatever
    the votes. Any other is kept if its probability is at least `min_probability`. Null texts count
    as empty, and so fail. Repeated rows are each returned and counted, null ids are passed on,
    other columns are ignored, and an empty table gives no rows.
    """
    judged = _apply_quality_rules(docs, rules, min_probability, id_column, text_column)
    return judged.select(F.col("key.id").alias(id_column), *judged.columns[1:])


def filter_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows that `assess_quality` keeps, with all their columns."""
    judged = _apply_quality_rules(docs, rules, min_probability, id_column, text_column)
    rejected = write_checkpoint(judged.filter(~F.col("kept")).select("key").distinct())
    rows = pack_rows(docs, key=row_key(id_column, text_column))
    return unpack_rows(rows.join(rejected.lookup, "key", "left_anti"))


def measure(text: Column) -> Column:
    """A struct of the counts on which rules vote. Lines count only if they hold a word."""

    def parts_of(found: Column) -> Column:
        return F.struct(
            found.alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
            F.concat(F.lit(" "), F.array_join(found, " "), F.lit(" ")).alias("spaced"),
            # Prose is nearly all small letters, so what is left without them is quick to search.
            F.regexp_replace(text, rf"[\p{{Ll}}{SPACE}]++", "").alias("unusual"),
        )

    def counts(parts: Column) -> Column:
        found = parts["words"]
        lines = parts["lines"]
        spaced = parts["spaced"]

        def characters(kind: str) -> Column:
            others = F.regexp_replace(parts["unusual"], f"{kind}+", "")
            return F.length(parts["unusual"]) - F.length(others)

        fields = {
            "n_words": F.size(found),
            "word_chars": F.length(spaced) - F.greatest(F.size(found), F.lit(1)) - 1,
            "n_symbols": characters("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(found),
            "n_lines": F.size(lines),
            "n_finished_lines": F.size(F.filter(lines, _has_terminal_punctuation)),
            "n_sentence_ends": characters("[.?。？।]"),
            "n_short_words": matches(spaced, r" \p{L}{1,3}+[.,]?+(?= )"),
            "n_letterless_words": matches(spaced, r" [^\p{L} ]++(?= )"),
            "n_non_letters": characters(r"[^\p{L}\p{M}]"),
            "n_capitals": characters(r"\p{Lu}"),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    return let(let(words(text), parts_of), counts)


def _has_terminal_punctuation(line: Column) -> Column:
    return F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(1)).isin(*_TERMINAL_PUNCTUATION)


def _count_repeated_words(found: Column) -> Column:
    """The number of words that lie in a window of five which occurs more than once.

    Hashes narrow the search down to a few windows, and those are then compared as text.
    """

    def spelled(start: Column) -> Column:
        window = F.concat_ws(" ", F.slice(found, start + 1, WINDOW_WORDS))
        return F.struct(window.alias("window"), start.alias("start"))

    def covered(starts: Column) -> Column:
        def new_words(start: Column, at: Column) -> Column:
            return F.least(start - F.get(starts, at - 1), F.lit(WINDOW_WORDS))

        return total(F.transform(starts, new_words))

    suspects = F.transform(
        let(_hash_windows(found), _find_duplicate_hash_positions), spelled
    )
    repeats = _keep_duplicate_entries(suspects, lambda entry: entry["window"])["start"]
    return F.when(
        F.size(found) > WINDOW_WORDS, let(F.sort_array(repeats), covered)
    ).otherwise(0)


def _hash_windows(found: Column) -> Column:
    """A hash of each five words in a row, from those of one, two and four."""

    def extended(
        heads: Column, head_words: int, tails: Column, tail_words: int
    ) -> Column:
        following = F.slice(tails, head_words + 1, F.size(tails))
        return F.zip_with(
            heads, following, lambda a, b: F.shiftleft(a, tail_words).bitwiseXOR(b)
        )

    def of_five(ones: Column) -> Column:
        fours = let(extended(ones, 1, ones, 1), lambda twos: extended(twos, 2, twos, 2))
        return F.slice(
            extended(fours, 4, ones, 1), 1, F.size(ones) - (WINDOW_WORDS - 1)
        )

    return let(F.transform(found, lambda word: F.xxhash64(word)), of_five)


def _find_duplicate_hash_positions(hashes: Column) -> Column:
    # Half a hash above its position sorts as a plain number, far faster than a struct.
    tagged = F.transform(
        hashes, lambda value, start: F.shiftleft(value, 32).bitwiseOR(start)
    )
    twins = _keep_duplicate_entries(tagged, lambda entry: F.shiftright(entry, 32))
    starts = F.transform(twins, lambda entry: entry.bitwiseAND(2**31 - 1).cast("int"))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), starts).otherwise(
        F.array()
    )


def _keep_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """The entries of an array whose key another one has too."""

    def beside_twin(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            return key(entry).isin(
                key(F.get(ordered, at - 1)), key(F.get(ordered, at + 1))
            )

        return F.filter(ordered, has_twin)

    return let(F.sort_array(entries), beside_twin)


def _apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    min_probability: float,
    id_column: str,
    text_column: str,
) -> DataFrame:
    if not 0 < len({rule.name for rule in rules}) == len(rules) <= MAX_RULES:
        raise InputError(f"give between 1 and {MAX_RULES} rules with different names")
    counts = F.inline(F.array(measure(text_or_empty(text_column))))
    measured = write_checkpoint(
        docs.select(row_key(id_column, text_column).alias("key"), counts)
    ).rows
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    voted = measured.withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS) | too_repetitive,
            "votes": F.struct(*(rule.vote().alias(rule.name) for rule in rules)),
        }
    )
    patterns = {
        tuple(votes): count for votes, count in voted.groupBy("votes").count().collect()
    }
    model = LabelModel.fit(patterns, len(rules))
    probability = model.probability([F.col("votes")[rule.name] for rule in rules])
    kept = ~F.col("base_failed") & (F.col("probability") >= min_probability)
    return voted.withColumn("probability", probability).withColumn("kept", kept)

"""Toxicity scoring with a weighted lexicon.

Texts are normalized and matched in one pass (see `lexicon`). Match weights are summed and divided
by the square root of the length, so that a single match neither flags a very long document nor is
diluted in a page-length one. Labelled documents in any language can be used to extend the lexicon
and fit the threshold, the density at which the score reaches 0.5.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenscope.functions.columns import named
from kitchenscope.llm.batches import make_batched_udf, to_valid_utf8
from kitchenscope.llm.examples import MAX_EXAMPLES, sample_labels
from kitchenscope.llm.lexicon import LexiconMatcher, normalize_words
from kitchenscope.llm.tables import row_key, write_checkpoint
from kitchenscope.sources.shipping import ship_package

# Seed lexicon of English insults. Words that often have a harmless meaning get lower weights.
INSULTS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "bitch*": 1.0,
    "clown": 0.4,
    "cretin*": 1.0,
    "disgusting": 0.5,
    "dumb": 0.5,
    "dumbass*": 1.0,
    "fuck*": 1.0,
    "go to hell": 1.0,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "jerk": 0.5,
    "kill yourself": 2.0,
    "loser": 0.6,
    "losers": 0.6,
    "moron": 1.0,
    "morons": 1.0,
    "pathetic": 0.5,
    "scum": 0.8,
    "scumbag*": 1.0,
    "shit": 0.6,
    "shut up": 0.5,
    "stupid": 0.7,
    "trash": 0.3,
    "worthless": 0.5,
}
# Allowlist of harmless phrases that contain a lexicon term.
EXCEPTIONS = (
    "bastard file",
    "circus clown",
    "clown fish",
    "dumb waiter",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "trash collection",
)

MAX_TERMS = 20_000

# Added to the word count so that very short texts do not get extreme densities.
_EXTRA_WORDS = 10
# Learned terms are whole words or word prefixes of these lengths.
_STEM_CHARS = (4, 5, 6, 7)
# Within a document, a term is counted once per distinct matching word, up to this cap.
_MAX_USES = 3
# A term is learned only if it raises the odds of toxicity by this factor and the effect is
# statistically significant.
_MIN_ODDS_RATIO = 10
_MAX_P_VALUE = 1e-5
_MAX_COUNTED_TERMS = 500_000
# Ratio between consecutive candidate thresholds.
_DENSITY_STEP = 1.1


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon model with term weights, exception phrases and the density that scores 0.5."""

    weights: Mapping[str, float] = field(default_factory=INSULTS.copy)
    exceptions: Sequence[str] = EXCEPTIONS
    threshold: float = 0.06

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, `score` from 0 to 1, `n_matches` and distinct matched `terms`.

        Null and empty texts score 0. Null ids and duplicate rows are preserved, other columns are
        ignored, and empty input returns no rows. No shuffle is required.
        """
        matched = docs.select(
            named(id_column).alias("id"), self._match(text_column).alias("found")
        )
        squared_density = F.col("found.density") ** 2
        score = squared_density / (squared_density + self.threshold**2)
        return matched.select(
            F.col("id").alias(id_column),
            score.alias("score"),
            "found.n_matches",
            "found.terms",
        )

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "toxic",
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "ToxicityModel":
        """Return a copy of this model with up to `max_terms` learned terms and a fitted threshold.

        Uses at most `max_examples` labelled documents, deduplicated by text. Null labels are
        skipped. The model is returned unchanged unless both classes are present.
        """
        sampled_labels = sample_labels(
            labels, id_column, named(label_column).cast("boolean"), max_examples
        )
        texts = docs.select(
            row_key(id_column, text_column).alias("key"),
            to_valid_utf8(text_column).alias("text"),
        )
        labelled = write_checkpoint(
            texts.join(sampled_labels.lookup, F.col("key.id") == F.col("id"))
        ).rows
        deduped = labelled.groupBy(F.col("key.digest").alias("digest"))
        deduped = deduped.agg(F.min("key").alias("key"), F.max("label").alias("label"))
        deduped = write_checkpoint(deduped.drop("digest"), toxic=F.count_if("label"))
        if not 0 < deduped.measures["toxic"] < deduped.count:
            return self
        examples = (
            labelled.drop("label").join(deduped.lookup, "key").select("text", "label")
        )
        learned_weights = _learn_terms(
            examples, deduped.measures["toxic"] / deduped.count, max_terms
        )
        extended_model = replace(self, weights={**self.weights, **learned_weights})
        return replace(
            extended_model, threshold=extended_model._best_threshold(examples)
        )

    def _match(self, text_column: str) -> Column:
        schema = "struct<density: double, n_matches: long, terms: array<string>>"
        make_matcher = partial(
            LexiconMatcher, dict(self.weights), list(self.exceptions)
        )
        return make_batched_udf(lambda: partial(_score_text, make_matcher()), schema)(
            to_valid_utf8(text_column)
        )

    def _best_threshold(self, examples: DataFrame) -> float:
        """Return the threshold with the fewest errors, closest to the current one if tied."""
        density = self._match("text")["density"]
        step = F.floor(F.log(_DENSITY_STEP, density / self.threshold)).alias("step")
        counts = (
            examples.select(step, "label").groupBy("step", "label").count().collect()
        )
        counts = [row for row in counts if row["step"] is not None]

        def count_errors(cutoff: int) -> int:
            return sum(
                count
                for bucket, is_toxic, count in counts
                if (bucket >= cutoff) != is_toxic
            )

        cutoffs = sorted(
            {0, *(bucket + offset for bucket, _, _ in counts for offset in (0, 1))},
            key=abs,
        )
        return self.threshold * _DENSITY_STEP ** min(cutoffs, key=count_errors)


def _score_text(matcher: LexiconMatcher, text: str) -> tuple[float, int, list[str]]:
    words = normalize_words(text)
    matches = matcher.find(words)
    density = sum(weight for _, weight in matches) / math.sqrt(
        len(words) + _EXTRA_WORDS
    )
    return density, len(matches), sorted({term for term, _ in matches})


def _learn_terms(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> dict[str, float]:
    """Return the most frequent terms that predict toxicity, weighted by smoothed precision."""
    ship_package(examples.sparkSession)
    counts = examples.mapInArrow(_count_terms, "term string, label boolean, uses long")
    toxic, clean = F.col("toxic"), F.col("clean")
    terms = counts.groupBy("term").agg(
        F.sum(F.when(F.col("label"), F.col("uses")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label"), 0).otherwise(F.col("uses"))).alias("clean"),
    )

    def compute_kl_term(count: Column, prior: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (prior * (toxic + clean)))
        ).otherwise(0.0)

    # Negative log of the Chernoff bound on the binomial tail.
    neg_log_p = compute_kl_term(toxic, toxic_rate) + compute_kl_term(
        clean, 1 - toxic_rate
    )
    raises_odds = toxic * (1 - toxic_rate) >= _MIN_ODDS_RATIO * toxic_rate * clean
    is_predictive = (
        raises_odds & (toxic > 2 * _MAX_USES) & (neg_log_p >= -math.log(_MAX_P_VALUE))
    )
    top_terms = (
        terms.filter(is_predictive).orderBy(toxic.desc(), "term").limit(max_terms)
    )
    return dict(top_terms.select("term", toxic / (toxic + clean + 1)).collect())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word and stem counts per label for one partition."""
    counters = {False: Counter(), True: Counter()}

    def flush_counts() -> Iterator[pa.RecordBatch]:
        for label, counter in counters.items():
            if counter:
                columns = [
                    list(counter),
                    [label] * len(counter),
                    list(counter.values()),
                ]
                yield pa.record_batch(columns, ["term", "label", "uses"])
                counter.clear()

    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            words, counter = set(normalize_words(text.as_py())), counters[label]
            stems = [
                f"{word[:n]}*" for n in _STEM_CHARS for word in words if len(word) >= n
            ]
            excess = {
                stem: n - _MAX_USES
                for stem, n in Counter(stems).items()
                if n > _MAX_USES
            }
            counter.update([*words, *stems])
            counter.subtract(excess)
            if len(counter) > _MAX_COUNTED_TERMS:
                yield from flush_counts()
    yield from flush_counts()

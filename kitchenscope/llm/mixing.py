"""Mix sources to target weights by capped water-filling, without Python UDFs.

A source's target is its weight times a common level, capped at `max_epochs` times its size; the
level rises until the targets use up the budget. Each document is then sampled once per full epoch
of its source, and once more if its seeded sampling hash (`ticket`) falls in the fractional epoch.

Planning reads only ids, sources and sizes, always through partial aggregates, so it handles heavily
skewed sources and any number of them.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenscope.errors import InputError
from kitchenscope.functions.columns import named
from kitchenscope.llm.tables import pack_rows, write_checkpoint, unpack_rows
from kitchenscope.llm.text import text_or_empty, words
from kitchenscope.operators.skew import broadcast_or_salted_join

_SAMPLE_HASH_BITS = 56
_DIGIT_BITS = 8


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    `weights` is either a mapping from source to weight, where unlisted sources get zero, or a
    sequence assigned round-robin to the sources in code-point order, null last. `budget` is the size
    of the mix as a multiple of the corpus; if the caps do not allow that much, every weighted source
    is sampled at its cap.

    Sizes are word counts, and a null text has size zero. Null is treated like any other source, and
    a source without words is not sampled. Rows with the same source and id, including null, have the
    same sampling hash and are sampled equally often. Empty input returns no rows.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0
    id_column: str = "doc_id"
    source_column: str = "source"
    text_column: str = "text"

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        values = [*weights, self.budget, self.max_epochs]
        if not self.weights or not all(0 <= value < math.inf for value in values):
            raise InputError(
                "a mix needs weights; they, budget and epochs must be finite and >= 0"
            )

    def account(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, source, `size`, `source_size`, `target`, `copies` and `taken`.

        `taken` is the sampled word count. Its total per source differs from the target by at most
        half the size of the rows that share one sampling hash.
        """
        sizes = self._sizes(docs)
        return broadcast_or_salted_join(sizes, self._plan(sizes), ["origin"]).select(
            F.col("id").alias(self.id_column),
            F.col("origin.name").alias(self.source_column),
            "size",
            "source_size",
            "target",
            _copy_count().alias("copies"),
            (_copy_count() * F.col("size")).alias("taken"),
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the mix, with one row per sampled copy, numbered from 0 in `repetition`."""
        rows = pack_rows(docs, origin=self._origin(), ticket=self._ticket())
        sampled = broadcast_or_salted_join(
            rows, self._plan(self._sizes(docs)), ["origin"]
        ).filter(_copy_count() > 0)
        repeated = sampled.select(
            "row", F.explode(F.sequence(F.lit(0), _copy_count() - 1)).alias("n")
        )
        return unpack_rows(repeated, {"repetition": F.col("n")})

    def _origin(self) -> Column:
        """Return the source as a non-null join key that sorts the null source last."""
        source = named(self.source_column)
        return F.struct(source.isNull().alias("unnamed"), source.alias("name"))

    def _ticket(self) -> Column:
        id_hash = F.xxhash64(F.lit(self.seed), named(self.id_column))
        return F.shiftrightunsigned(id_hash, 64 - _SAMPLE_HASH_BITS)

    def _sizes(self, docs: DataFrame) -> DataFrame:
        sizes = docs.select(
            named(self.id_column).alias("id"),
            self._origin().alias("origin"),
            self._ticket().alias("ticket"),
            F.size(words(text_or_empty(self.text_column))).cast("long").alias("size"),
        )
        return write_checkpoint(sizes).rows

    def _plan(self, sizes: DataFrame) -> DataFrame:
        """Compute each source's size, `target`, full `epochs` and fractional-epoch `cutoff`."""
        sources = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
        sources = write_checkpoint(sources, words=F.sum("source_size"))
        weighted = self._weighted(sources.rows)
        cap = F.col("source_size") * float(self.max_epochs)
        level = _solve_words_per_weight(
            weighted, cap, self.budget * (sources.measures["words"] or 0)
        )
        target_size = F.when(
            F.col("weight") > 0, F.least(F.col("weight") * level, cap)
        ).otherwise(0.0)
        targets = weighted.select("origin", "source_size", target_size.alias("target"))
        epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        return _add_sampling_cutoffs(targets.withColumn("epochs", epochs), sizes)

    def _weighted(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            weight_cases = [
                F.when(F.col("origin.name").eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            ]
            return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
        weight_array = F.array(*(F.lit(float(weight)) for weight in self.weights))
        weight_index = F.pmod("rank", F.lit(len(self.weights))).cast("int")
        return _rank_sources(sources).withColumn("weight", weight_array[weight_index])


def _copy_count() -> Column:
    return F.col("epochs") + (F.col("ticket") < F.col("cutoff")).cast("long")


def _rank_sources(sources: DataFrame) -> DataFrame:
    """Rank the sources from 0 by adding partition offsets to row numbers within range partitions."""
    partitioned = sources.repartitionByRange("origin").withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = write_checkpoint(partitioned).rows
    counts = sorted(partitioned.groupBy("range").count().collect())
    offsets = [0] * (counts[-1][0] + 1 if counts else 1)
    running_total = 0
    for partition_id, count in counts:
        offsets[partition_id], running_total = running_total, running_total + count
    local_rank = F.row_number().over(Window.partitionBy("range").orderBy("origin")) - 1
    return write_checkpoint(
        partitioned.withColumn("rank", F.lit(offsets)[F.col("range")] + local_rank)
    ).rows


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Solve for words per unit of weight by repeatedly capping sources and redistributing the rest."""
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, F.col("weight")))
        ).first()
        if not uncapped_weight:
            return math.inf
        next_level = (budget - (capped_words or 0)) / uncapped_weight
        if next_level <= level * (1 + 1e-12):
            return level
        level = next_level


def _add_sampling_cutoffs(targets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add each source's hash `cutoff`, where the cumulative size is closest to its fractional epoch.

    A radix search narrows the hash by one digit per pass, using at most 256 sums per source, so no
    source is ever sorted. A source is resolved once its prefix matches a single hash.
    """
    remaining_words = F.col("target") - F.col("epochs") * F.col("source_size")
    pending = targets.select(
        "origin", remaining_words.alias("missing"), F.lit(0).alias("prefix")
    )
    pending = pending.filter(F.col("missing") > 0)
    cutoffs = None
    preceding_size = F.sum("size").over(
        Window.partitionBy("origin").orderBy("prefix")
    ) - F.col("size")
    is_resolved = F.col("lowest") == F.col("highest")
    for shift in range(_SAMPLE_HASH_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        matches_prefix = F.shiftright("ticket", shift + _DIGIT_BITS) == F.col("prefix")
        rows = broadcast_or_salted_join(sizes, pending, ["origin"]).filter(
            matches_prefix
        )
        histogram = rows.groupBy(
            "origin", "missing", F.shiftright("ticket", shift).alias("prefix")
        )
        histogram = histogram.agg(
            F.sum("size").alias("size"),
            F.min("ticket").alias("lowest"),
            F.max("ticket").alias("highest"),
        ).withColumn("missing", F.col("missing") - preceding_size)
        cutoff_bins = histogram.filter(
            (F.col("missing") > 0) & (F.col("missing") <= F.col("size"))
        )
        checkpoint = write_checkpoint(cutoff_bins, open=F.count_if(~is_resolved))
        cutoff = F.col("lowest") + (2 * F.col("missing") >= F.col("size")).cast("long")
        resolved = checkpoint.rows.filter(is_resolved).select(
            "origin", cutoff.alias("cutoff")
        )
        cutoffs = resolved if cutoffs is None else cutoffs.union(resolved)
        if not checkpoint.measures["open"]:
            break
        pending = checkpoint.rows.filter(~is_resolved).select(
            "origin", "missing", "prefix"
        )
    return write_checkpoint(
        targets.join(cutoffs, "origin", "left").fillna({"cutoff": 0})
    ).rows

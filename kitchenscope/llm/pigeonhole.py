"""Assign 64-bit fingerprints to bounded buckets so every pair within a Hamming radius shares one.

If the bits are split into `radius + n` blocks, two fingerprints within the radius match on at least
`n` blocks (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007). The same
holds for a bucket's unmasked bits, so an oversized bucket can be split recursively without missing
a pair. Bucket keys therefore get longer automatically as the corpus grows.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenscope.errors import InputError
from kitchenscope.llm.tables import Checkpoint, write_checkpoint

BITS = 64
MAX_RADIUS = 15

# Fingerprints sampled per full bucket to estimate bucket sizes. The estimate only affects which
# bucket a pair shares, so sampling error never causes a missed pair.
_PROBES_PER_BUCKET = 64


def bucket_key(mask: Column, fingerprint: Column) -> Column:
    """Hash a masked fingerprint to a bucket key. A hash collision only merges two buckets."""
    return F.xxhash64(mask, fingerprint.bitwiseAND(mask))


def within_hamming_distance(radius: int, left: Column, right: Column) -> Column:
    """Return whether two fingerprints differ in at most `radius` bits."""
    return F.bit_count(left.bitwiseXOR(right)) <= radius


def assign_masks(
    distinct: Checkpoint, radius: int, bucket_rows: int, agreeing: int = 1
) -> DataFrame:
    """Explode each distinct `fingerprint` into one row per `mask` used to bucket it.

    Masks start with `agreeing` blocks and are extended until no bucket is much larger than
    `bucket_rows`.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise InputError(f"the bit distance must lie between 0 and {MAX_RADIUS}")
    key = bucket_key(F.col("mask"), F.col("fingerprint"))
    stride = max(1, bucket_rows // _PROBES_PER_BUCKET)
    initial_masks = F.explode(_to_long_array(_extend_mask(0, radius, agreeing))).alias(
        "mask"
    )
    entries = distinct.rows.select("fingerprint", initial_masks)
    while distinct.count > bucket_rows:
        sample = entries.filter(F.pmod(F.xxhash64("fingerprint"), stride) == 0)
        sizes = sample.groupBy(
            key.alias("bucket"), F.col("mask").alias("coarse")
        ).count()
        can_split = BITS - F.bit_count("coarse") > radius
        oversized = write_checkpoint(
            sizes.filter((F.col("count") * stride > bucket_rows) & can_split)
        )
        if not oversized.count:
            break
        # Safe to collect: the number of masks depends on the radius and split depth, not data size.
        masks = [
            mask for (mask,) in oversized.rows.select("coarse").distinct().collect()
        ]
        extensions = F.array(
            *(_to_long_array(_extend_mask(mask, radius, 1)) for mask in masks)
        )
        child_masks = F.try_element_at(
            F.map_from_arrays(_to_long_array(masks), extensions), F.col("coarse")
        )
        join_condition = (key == F.col("bucket")) & (F.col("mask") == F.col("coarse"))
        entries = entries.join(oversized.lookup, join_condition, "left").select(
            "fingerprint",
            F.explode(F.coalesce(child_masks, F.array("mask"))).alias("mask"),
        )
    return entries


def _extend_mask(mask: int, radius: int, agreeing: int) -> list[int]:
    """Return one extended mask per combination of `agreeing` blocks of unmasked bits."""
    free_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    blocks = [
        sum(free_bits[offset :: radius + agreeing])
        for offset in range(radius + agreeing)
    ]
    return [mask | sum(selected) for selected in combinations(blocks, agreeing)]


def _to_long_array(masks: list[int]) -> Column:
    signed = [(mask + 2**63) % 2**64 - 2**63 for mask in masks]
    return F.array(*(F.lit(mask).cast("long") for mask in signed))

"""Fold assignment and sampling of labelled documents for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenscope.functions.columns import named
from kitchenscope.llm.tables import Checkpoint, write_checkpoint

MAX_EXAMPLES = 200_000


def in_fold(doc_id: Column, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo `num_folds` is `fold`. False for a null id."""
    return (F.crc32(doc_id.cast("string")) % num_folds).eqNullSafe(fold)


def sample_labels(
    labels_df: DataFrame, id_column: str, label: Column, max_examples: int
) -> Checkpoint:
    """Sample up to `max_examples` rows of `id` and boolean `label`, deterministically by id hash.

    Rows with a null id or label are dropped. An id with several labels is true if any of them is.
    """
    examples = labels_df.select(
        named(id_column).alias("id"), label.alias("label")
    ).dropna()
    examples = write_checkpoint(
        examples.groupBy("id").agg(F.max("label").alias("label"))
    )
    if examples.count <= max_examples:
        return examples
    # The final limit runs in a single task, so downsample to about twice `max_examples` first.
    hash_bucket = F.pmod(F.xxhash64("id"), examples.count)
    sampled_df = examples.rows.filter(hash_bucket < 2 * max_examples)
    return write_checkpoint(sampled_df.orderBy(hash_bucket, "id").limit(max_examples))

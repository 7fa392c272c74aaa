"""Sum fixed-size NumPy matrices computed from a DataFrame's Arrow record batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenscope.sources.shipping import ship_package

# Maximum rows per kernel call, which bounds the size of dense intermediate arrays.
CHUNK_ROWS = 256


def sum_matrices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum `kernel` over all rows. Each partition emits a partial sum, and a shuffle merges them."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), CHUNK_ROWS):
                total += kernel(batch.slice(start, CHUNK_ROWS))
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.flat[nonzero_indices]}
        )

    ship_package(df.sparkSession)
    partial_sums_df = df.mapInArrow(sum_partition, "cell bigint, value double")
    sums = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total

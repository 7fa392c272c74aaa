"""Pack string columns into a single column to reduce shuffle size.

Each string is shuffled with its offset and length, which vary by row and compress poorly. In rows
with many short strings, this overhead is about as large as the data itself.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenscope.functions.columns import named

_SEPARATOR, _NULL = "\x1f", "\x1e"


def pack_texts(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Pack string columns into `_joined`, or the `_apart` array if concatenation would be lossy."""
    df = df.withColumn("_apart", F.array(*map(named, column_names))).drop(*column_names)
    combined = F.concat_ws(" ", "_apart")
    is_packable = (
        F.is_valid_utf8(combined)
        & ~combined.contains(_SEPARATOR)
        & ~combined.contains(_NULL)
    )
    df = df.withColumn(
        "_joined", F.when(is_packable, F.array_join("_apart", _SEPARATOR, _NULL))
    )
    return df.withColumn("_apart", F.when(F.col("_joined").isNull(), F.col("_apart")))


def unpack_texts(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Restore the columns packed by `pack_texts`, appending them after the other columns."""
    df = df.withColumn("_joined", F.split("_joined", _SEPARATOR))
    unpacked_columns = {
        name: F.coalesce(
            F.nullif(F.col("_joined")[i], F.lit(_NULL)), F.col("_apart")[i]
        )
        for i, name in enumerate(column_names)
    }
    return df.withColumns(unpacked_columns).drop("_joined", "_apart")

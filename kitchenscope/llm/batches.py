"""Helpers for running row-level Python functions as batched Arrow UDFs."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from kitchenscope.llm.text import text_or_empty
from kitchenscope.sources.shipping import ship_package

# Maximum number of rows in a batch to materialise as Python objects at a time.
_SLICE_ROWS = 256


def to_valid_utf8(column_name: str) -> Column:
    """Prepare a string column for Python: fill nulls with "" and replace invalid UTF-8."""
    return F.make_valid_utf8(text_or_empty(column_name))


def make_batched_udf(
    row_func_factory: Callable[[], Callable[..., Any]], return_ddl: str
) -> Callable[..., Column]:
    """Build a UDF that calls `row_func_factory` once per task and applies the result per row."""
    ship_package(SparkSession.active())
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_func = row_func_factory()
        for batch in batches:
            for offset in range(0, len(batch), _SLICE_ROWS):
                column_values = map(
                    _to_python_values, batch.slice(offset, _SLICE_ROWS).flatten()
                )
                yield pa.array(list(map(row_func, *column_values)), arrow_type)

    struct_udf = F.arrow_udf(process_batches, return_type)
    return lambda *columns: struct_udf(
        F.struct(*(column.alias(f"argument_{i}") for i, column in enumerate(columns)))
    )


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to a list. Integer lists become NumPy arrays, which is much faster."""
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        return list(column.to_numpy(zero_copy_only=False))
    return column.to_pylist()

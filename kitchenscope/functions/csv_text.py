"""Parse CSV documents stored in a column, where each may have its own header.

Spark's CSV reader applies one header to all files, and `from_csv` parses only a single record.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kitchenscope.functions.text import strip

# All quantifiers are possessive, so matching is linear and long fields cannot overflow the stack.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?:\A\ufeff)?+(?!\r?\n|\z)({_FIELD}(?:,{_FIELD})*+)"
_FIELD_AND_COMMA = rf'"?+((?<="){_QUOTED_TEXT}|[^,]*+)[^,]*+,'


def csv_lines(document: Column) -> Column:
    """Split a document into its header and records, skipping the BOM and empty lines."""
    return F.regexp_extract_all(document, F.lit(_RECORD), 1)


def csv_record_count(document: Column) -> Column:
    """Count the records after the header, returning 0 for a null document."""
    return F.greatest(F.array_size(csv_lines(document)) - 1, F.lit(0)).cast("long")


def csv_fields(record: Column) -> Column:
    """Split a record into fields and remove enclosing quotes; inner quotes stay escaped."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )


def csv_header(document: Column) -> Column:
    """Extract a document's column names, with surrounding whitespace trimmed."""
    return F.transform(csv_fields(F.regexp_extract(document, _RECORD, 1)), strip)


def csv_positions(header: Column, column_names: Sequence[str]) -> Column:
    """Return the zero-based index of each column in the header, or -1 if it is missing."""
    return F.array(*[F.array_position(header, name) - 1 for name in column_names]).cast(
        "array<int>"
    )


def csv_cell(fields: Column, index: Column) -> Column:
    """Return the unescaped value at `index` in a `csv_fields` array; null if empty or missing."""
    return F.nullif(F.replace(F.get(fields, index), F.lit('""'), F.lit('"')), F.lit(""))

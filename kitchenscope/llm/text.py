"""Column expressions for document text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from kitchenscope.functions.columns import named

# SPACE is ASCII whitespace for use inside a character class. WORD matches a run of anything else.
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def text_or_empty(name: str) -> Column:
    """Return the named text column with nulls replaced by empty strings."""
    return F.coalesce(named(name), F.lit(""))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, normalized first as a single-character split is fastest."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regex pattern."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    An expression that is used inside an array function is otherwise evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)

"""Parse the feed's string fields: missing values, numbers, grades, ZIP codes and keyword flags."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from kitchenscope.functions.columns import finite_or_null

# Strings that spreadsheet and dataframe tools write for missing values.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A violation is flagged as critical if its description contains any of these substrings.
CRITICAL_KEYWORDS = (
    "rodent",
    "roaches",
    "sewage",
    "no hot water",
    "no hot",
    "improper holding",
    "critical",
    "major",
    "risk",
    "imminent",
    "closure",
)

# The grades that an establishment posts, from best to worst.
LETTER_GRADES = ("A", "B", "C")

# All Unicode whitespace characters; the ideographic space (U+3000) has the highest code point.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_DECIMAL = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's `trim` removes only spaces."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal, or return null. A plain cast also accepts `12d`, `NaN` and `inf`."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def normalize_grade(text: Column) -> Column:
    """Uppercase and trim a grade, expanding `N/A` to `NOT APPLICABLE`."""
    grade = strip(F.upper(text))
    normalized = F.when(grade == "N/A", "NOT APPLICABLE").otherwise(grade)
    return F.when(is_letter_grade(text), text).otherwise(normalized)


def normalize_zip(value: Column) -> Column:
    """Return a five-character ZIP code, dropping any ZIP+4 suffix and restoring leading zeros."""
    return F.lpad(value.cast("string"), 5, "0")


def contains_any_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Return true if the text contains any keyword (case-insensitive); false for null."""
    phrases = dict.fromkeys(keyword.lower() for keyword in keywords)
    # A phrase that contains another phrase is redundant, since the shorter one also matches.
    search_phrases = [
        p for p in phrases if not any(other != p and other in p for other in phrases)
    ]
    # Searching UTF-8 bytes finds the same matches as searching strings, in half the time.
    lowercase_bytes = F.lower(text).cast("binary")
    matches = [
        F.contains(lowercase_bytes, F.lit(phrase.encode())) for phrase in search_phrases
    ]
    return F.coalesce(reduce(operator.or_, matches, F.lit(False)), F.lit(False))


def is_closure(action: Column) -> Column:
    """Return true if the action contains `closed`. Also matches `re-closed` and `not closed`."""
    return contains_any_keyword(action, ["closed"])


def is_letter_grade(grade: Column) -> Column:
    """Return true if a normalised grade is A, B or C, rather than pending or missing."""
    return grade.isin(*LETTER_GRADES)


def parse_critical_flag(critical_flag: Column) -> Column:
    """Parse the health department's critical flag as a boolean; return null if unspecified."""
    return F.when(critical_flag == "Critical", True).when(
        critical_flag == "Not Critical", False
    )

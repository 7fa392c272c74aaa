"""Clean raw strings into typed violation rows. Every step is a projection; no rows are dropped."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenscope.functions.columns import named
from kitchenscope.functions.dates import parse_date
from kitchenscope.functions.text import (
    CRITICAL_KEYWORDS,
    MISSING_MARKERS,
    contains_any_keyword,
    normalize_grade,
    normalize_zip,
    parse_number,
)
from kitchenscope.schemas import FINDING_COLUMNS

# Columns copied under a RAW_ prefix so that cleaned values can be traced to their source text.
TRACED_COLUMNS = ("violation_description", "grade", "score", "inspection_date")


@dataclass(frozen=True)
class CleaningRules:
    """Missing-value markers, critical-violation keywords and additional date formats."""

    missing_markers: Sequence[str] = MISSING_MARKERS
    keywords: Sequence[str] = CRITICAL_KEYWORDS
    date_formats: Sequence[str] = ()


DEFAULT_RULES = CleaningRules()


def clean(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean a raw batch or streaming DataFrame. Unrecognised columns pass through."""
    return (
        raw.transform(trim_headers)
        .transform(blank_missing, rules.missing_markers)
        .transform(keep_raw_columns)
        .transform(standardize, rules)
        .transform(resolve_zip)
    )


def trim_headers(raw: DataFrame) -> DataFrame:
    """Strip whitespace from column names.

    Header matching is case-sensitive but Spark's column names are not, so a name that would
    collide with another header or a cleaned column, such as `CAMIS`, gets a trailing underscore.
    """
    names: dict[str, str] = {}
    for header in raw.columns:
        name = header.strip()
        while name.lower() in names or (
            name.lower() in FINDING_COLUMNS and not name.islower()
        ):
            name += "_"
        names[name.lower()] = name
    return raw.toDF(*names.values())


def blank_missing(
    raw: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace empty strings and exact matches of `markers` with null."""
    missing_values = [F.lit(marker) for marker in ("", *markers)]
    string_columns = {
        name: named(name) for name, dtype in raw.dtypes if dtype == "string"
    }
    return raw.withColumns(
        {
            name: F.when(~col.isin(missing_values), col)
            for name, col in string_columns.items()
        }
    )


def keep_raw_columns(raw: DataFrame) -> DataFrame:
    """Copy each of the `TRACED_COLUMNS` present in the input to `RAW_<name>`."""
    return raw.withColumns(
        {f"RAW_{name}": F.col(name) for name in TRACED_COLUMNS if name in raw.columns}
    )


def standardize(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse the date and score, normalise the grade and flag critical descriptions.

    A missing `camis` or `violation_description` column is filled with empty strings. Other missing
    columns are not added.
    """
    dtypes = dict(raw.dtypes)
    parsers = {
        "inspection_date": lambda text: parse_date(text, rules.date_formats),
        "score": parse_number,
        "grade": normalize_grade,
    }
    columns = {
        name: parse(F.col(name))
        for name, parse in parsers.items()
        if dtypes.get(name) == "string"
    }
    for name in ("camis", "violation_description"):
        columns[name] = F.col(name).cast("string") if name in dtypes else F.lit("")
    description = columns["violation_description"]
    columns["is_critical_description"] = contains_any_keyword(
        description, rules.keywords
    )
    return raw.withColumns(columns)


def resolve_zip(rows: DataFrame) -> DataFrame:
    """Normalise `zipcode`, falling back to `postal_code` only if there is no `zipcode` column."""
    for source in ("zipcode", "postal_code"):
        if source in rows.columns:
            return rows.withColumn("zipcode", normalize_zip(F.col(source)))
    return rows

"""Data quality reports on raw rows, including rows that the analysis would silently drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenscope.functions.columns import all_not_null, named
from kitchenscope.functions.dates import parse_date
from kitchenscope.functions.text import normalize_grade, normalize_zip, parse_number
from kitchenscope.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    blank_missing,
    clean,
)
from kitchenscope.operators.skew import salted_join
from kitchenscope.schemas import INSPECTION_KEY, require_columns
from kitchenscope.sources.scratch import materialize

# Validation rule for the non-missing values of each field that the analysis depends on.
FIELD_VALIDATORS = {
    "camis": lambda col: col.rlike(r"\A\d+\z"),
    "inspection_date": lambda col: parse_date(col).isNotNull(),
    "score": lambda col: parse_number(col).isNotNull(),
    "grade": lambda col: normalize_grade(col) != "",
    "zipcode": lambda col: normalize_zip(col).rlike(r"\A\d{5}\z"),
    "latitude": lambda col: parse_number(col).isNotNull(),
    "longitude": lambda col: parse_number(col).isNotNull(),
}


def profile_field_quality(raw: DataFrame) -> DataFrame:
    """Count the missing, invalid and valid values of each field in a single pass."""
    require_columns(raw, FIELD_VALIDATORS, "the field quality report")
    count_exprs = [
        F.struct(
            F.lit(name).alias("field"),
            F.count("*").alias("total_rows"),
            F.count(name).alias("present_rows"),
            F.count_if(validator(F.col(name))).alias("valid_rows"),
        )
        for name, validator in FIELD_VALIDATORS.items()
    ]
    counts = (
        blank_missing(raw)
        .agg(F.array(*count_exprs).alias("fields"))
        .select(F.inline("fields"))
    )
    return counts.select(
        "field",
        "total_rows",
        (F.col("total_rows") - F.col("present_rows")).alias("missing_rows"),
        (F.col("present_rows") - F.col("valid_rows")).alias("invalid_rows"),
        "valid_rows",
    )


def count_normalized_values(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count the grade and ZIP values that cleaning changes, grouped by raw and cleaned value."""
    fields = ("grade", "zipcode")
    require_columns(raw, fields, "the report of rewritten cells")
    cleaned = clean(raw.withColumn("_raw", F.struct(*fields)), rules)
    value_pairs = [
        F.struct(
            F.lit(name).alias("field"),
            F.col("_raw")[name].alias("raw_value"),
            F.col(name).alias("cleaned_value"),
        )
        for name in fields
    ]
    return (
        cleaned.select(F.inline(F.array(*value_pairs)))
        .filter(~F.col("raw_value").eqNullSafe(F.col("cleaned_value")))
        .groupBy("field", "raw_value", "cleaned_value")
        .agg(F.count("*").alias("row_count"))
    )


def find_unusable_rows(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the unmodified raw rows excluded from ZIP summaries, with the first matching `reason`.

    A row without a ZIP is still usable if another row of the same inspection has one.
    """
    cleaned = clean(raw.withColumn("_raw", F.struct("*")), rules)
    required_cols = [*INSPECTION_KEY, "zipcode"]
    require_columns(cleaned, required_cols, "the quarantine")
    reason = (
        F.when(F.col("camis").isNull(), "no_camis")
        .when(F.col("RAW_inspection_date").isNull(), "no_date")
        .when(F.col("inspection_date").isNull(), "bad_date")
        .otherwise("no_zip")
    )
    incomplete = cleaned.filter(~all_not_null(required_cols))
    incomplete = materialize(
        incomplete.select(*INSPECTION_KEY, "_raw", reason.alias("reason"))
    )
    keys_with_zip = (
        cleaned.filter(F.col("zipcode").isNotNull()).select(*INSPECTION_KEY).distinct()
    )
    return salted_join(incomplete, keys_with_zip, INSPECTION_KEY, "left_anti").select(
        "_raw.*", "reason"
    )


def find_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Return one row per group of duplicate raw rows, comparing all columns except `row_seq`.

    Unreported columns are hashed into a single SHA-256 digest to avoid shuffling long strings.
    """
    report_cols = [*INSPECTION_KEY, "violation_code"]
    other_cols = F.struct(
        *[named(name) for name in raw.drop("row_seq", *report_cols).columns]
    )
    digest = F.unhex(F.sha2(F.to_json(other_cols), 256))
    groups = raw.groupBy(*report_cols, digest).agg(
        F.min("row_seq").alias("first_row_seq"),
        F.max("row_seq").alias("last_row_seq"),
        F.count("*").alias("copies"),
    )
    duplicates = groups.filter(F.col("copies") > 1)
    return duplicates.select("first_row_seq", "last_row_seq", "copies", *report_cols)

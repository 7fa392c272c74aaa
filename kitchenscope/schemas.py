"""Table schemas shared between jobs, and schema validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from kitchenscope.errors import InputError

# The string columns of the published inspection feed, in source order.
FEED_COLUMNS = (
    "camis",
    "dba",
    "boro",
    "building",
    "street",
    "zipcode",
    "phone",
    "cuisine_description",
    "inspection_date",
    "action",
    "violation_code",
    "violation_description",
    "critical_flag",
    "score",
    "grade",
    "record_date",
    "inspection_type",
    "latitude",
    "longitude",
)

# An inspection is uniquely identified by establishment ID and timestamp.
INSPECTION_KEY = ("camis", "inspection_date")

# Inspection columns common to all cleaned rows, regardless of source schema.
FINDING_COLUMNS = (
    *INSPECTION_KEY,
    "zipcode",
    "violation_code",
    "violation_description",
    "is_critical_description",
    "score",
    "grade",
    "action",
)

_FEED_SCHEMA = ", ".join(f"{name} string" for name in FEED_COLUMNS)

RAW_ROWS_SCHEMA = f"row_seq bigint, {_FEED_SCHEMA}"
PULLED_ROWS_SCHEMA = f"row_seq bigint, pulled_at timestamp_ntz, {_FEED_SCHEMA}"
DOWNLOADED_ROWS_SCHEMA = f"row_no bigint, {_FEED_SCHEMA}, pull_id bigint"
FEED_RESPONSES_SCHEMA = (
    "page_id bigint, pull_id bigint, page_offset bigint, page_limit int, "
    "fetched_at timestamp_ntz, http_status int, body string"
)

# Nested arrays of polygons, rings (exterior first, then holes) and vertices.
GEOMETRY_TYPE = "array<array<array<struct<x:double,y:double>>>>"


def require_columns(
    df: DataFrame, required_cols: Iterable[str], operation: str
) -> None:
    """Raise `InputError` listing any columns required by `operation` that are missing from `df`."""
    available_cols = set(df.columns)
    missing_cols = [
        name for name in dict.fromkeys(required_cols) if name not in available_cols
    ]
    if missing_cols:
        raise InputError(
            f"{operation} needs these missing columns: {', '.join(missing_cols)}"
        )


def get_ordering_columns(df: DataFrame) -> list[str]:
    """Return the columns that define the source row order, or an empty list if it is unknown.

    Downloads number records within a pull and exports within a file; other tables have a global
    `row_seq`. Rows duplicated by a spatial join use `boundary_id` as a tiebreaker.
    """
    available_cols = set(df.columns)
    for order_cols in (["pull_id", "row_no"], ["file_id", "row_no"], ["row_seq"]):
        if available_cols.issuperset(order_cols):
            return (
                [*order_cols, "boundary_id"]
                if "boundary_id" in available_cols
                else order_cols
            )
    return []

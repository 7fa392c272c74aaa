"""CSV readers and writers that preserve values as strings and record row order in a column."""

import re
from collections import Counter
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenscope.functions.csv_text import (
    csv_cell,
    csv_fields,
    csv_header,
    csv_lines,
    csv_positions,
)
from kitchenscope.schemas import get_ordering_columns
from kitchenscope.sources.files import (
    is_from_files,
    build_file_listing,
    find_first_data_file,
    is_parquet,
    read_text_table,
    make_head_reader,
    with_source_file,
    write_output,
)

# RFC 4180: quotes are doubled, backslashes and NULs are literal, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable, so cap the file size. This is about 100 MB of raw rows.
ROWS_PER_FILE = 250_000
_ROWS_PER_FILE_SETTING = "spark.sql.files.maxRecordsPerFile"

# Matches a header terminated by CR or CRLF, ignoring line breaks in quoted column names.
_CR_ENDING = re.compile(rb'(?:[^"\r\n]++|"[^"]*+")*+(\r\n?)')
_MAX_HEADER_BYTES = 2**16
# Opening remote files is I/O-bound, so headers are read concurrently by this many threads.
_HEADER_READERS = 32

# A generated `row_seq` has the split rank in its high bits and the row position in its low bits.
_POSITION_BITS = 32
_SPLIT_RANKS = 2 ** (63 - _POSITION_BITS)


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write UTF-8 CSV files with a header, overwriting previous output.

    Files are capped at `ROWS_PER_FILE` rows, unless the session configures its own limit.
    """
    limit = int(df.sparkSession.conf.get(_ROWS_PER_FILE_SETTING))
    options = {
        "lineSep": "\n",
        "maxRecordsPerFile": limit if limit > 0 else ROWS_PER_FILE,
    }
    write_output(df, path, "csv", partition_by, **CSV_DIALECT, **options)


def build_stream_options(
    spark: SparkSession, path: str, multi_line: bool = True
) -> dict[str, object]:
    """Build streaming CSV read options. All files must use the first file's line ending."""
    file = find_first_data_file(spark, path) if multi_line else None
    return _build_read_options(
        multi_line, _detect_line_endings(spark, [file])[0] if file else None
    )


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = True
) -> DataFrame:
    """Read CSV files that share a header, as strings unless a `schema` is given.

    Each file may use LF, CRLF or CR line endings. With `multi_line`, values may contain line
    breaks, but each file is read by a single task; without it Spark splits large files. Input
    without ordering columns gets a `row_seq` ordered by file name, then row position.
    """
    base_df = spark.read.options(**_build_read_options(multi_line)).csv(
        path, schema=schema
    )
    files = base_df.inputFiles()
    # Fail on a header mismatch rather than map the file's columns by position.
    enforce_schema = schema is not None or len(files) == 1
    scans = [
        spark.read.options(**_build_read_options(multi_line, ending))
        .csv(path, schema=base_df.schema, enforceSchema=enforce_schema)
        .filter(has_ending)
        for ending, has_ending in _build_line_ending_filters(
            spark, files if multi_line else []
        ).items()
    ]
    if ordering_columns := get_ordering_columns(base_df):
        df = reduce(DataFrame.unionByName, scans)
        return df.withColumns(
            {name: F.col(name).cast("long") for name in ordering_columns}
        )
    listing_df = build_file_listing(spark, files)
    sequenced_dfs = [_add_row_seq(scan_df, listing_df, len(files)) for scan_df in scans]
    return reduce(DataFrame.unionByName, sequenced_dfs)


def _build_read_options(
    multi_line: bool, ending: str | None = None
) -> dict[str, object]:
    """Build CSV read options. Without `ending`, Spark converts CR/CRLF to LF even within values."""
    return {
        **CSV_DIALECT,
        "multiLine": multi_line,
        **({"lineSep": ending} if ending else {}),
    }


def _detect_line_endings(spark: SparkSession, files: Sequence[str]) -> list[str | None]:
    """Return each file's header line ending: CR, CRLF, or None for LF or no line ending."""
    read_head = make_head_reader(spark, _MAX_HEADER_BYTES)

    def detect_ending(file: str) -> str | None:
        match = _CR_ENDING.match(read_head(file))
        return match[1].decode() if match else None

    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        return list(pool.map(detect_ending, files))


def _build_line_ending_filters(
    spark: SparkSession, files: Sequence[str]
) -> dict[str | None, Column]:
    """Build a file filter per line ending, enumerating only files with a less common ending."""
    endings = _detect_line_endings(spark, files)
    default_ending = Counter(endings).most_common(1)[0][0] if endings else None
    overrides = {
        file: ending for file, ending in zip(files, endings) if ending != default_ending
    }
    filters = {default_ending: ~is_from_files(overrides) if overrides else F.lit(True)}
    for ending in dict.fromkeys(overrides.values()):
        filters[ending] = is_from_files(
            file for file in overrides if overrides[file] == ending
        )
    return filters


def _add_row_seq(
    scan_df: DataFrame, listing_df: DataFrame, num_files: int
) -> DataFrame:
    """Prepend a `row_seq` column ordered by file, split and row position within the split."""
    ranks_per_file = _SPLIT_RANKS // max(num_files, 1)
    start_ratio = F.col("_metadata.file_block_start") / F.col("_metadata.file_size")
    position = F.monotonically_increasing_id().bitwiseAND(2**_POSITION_BITS - 1)
    df = scan_df.withColumns(
        {"_split": F.floor(start_ratio * ranks_per_file), "_place": position}
    )
    split_rank = F.col("_file_id") * ranks_per_file + F.col("_split")
    row_seq = (F.shiftleft(split_rank, _POSITION_BITS) + F.col("_place")).alias(
        "row_seq"
    )
    sequenced_df = with_source_file(df, listing_df).select(row_seq, "*")
    return sequenced_df.drop("_file_path", "_file_id", "_split", "_place")


def read_raw(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read raw rows from CSV files or from a Parquet table of the same string values."""
    if is_parquet(spark, path):
        return read_text_table(spark, path)
    return read_csv(spark, path, multi_line=multi_line)


def parse_csv_documents(
    df: DataFrame, text_column: str, columns: Sequence[str]
) -> DataFrame:
    """Explode the CSV documents in `text_column` into records, using each document's own header.

    Each row has its document's other columns, `header` (the column names), a zero-based
    `record_no` and one string column for each name in `columns`.
    """
    other_columns = [name for name in df.columns if name != text_column]
    records_df = (
        df.withColumn("header", csv_header(F.col(text_column)))
        .withColumn("_positions", csv_positions(F.col("header"), columns))
        .select(
            *other_columns,
            "header",
            "_positions",
            F.posexplode(csv_lines(F.col(text_column))),
        )
        .filter(F.col("pos") > 0)
        .withColumn("_fields", csv_fields(F.col("col")))
    )
    fields = F.col("_fields")
    positions = F.col("_positions")
    cells = [
        csv_cell(fields, positions[index]).alias(name)
        for index, name in enumerate(columns)
    ]
    record_no = (F.col("pos") - 1).cast("long").alias("record_no")
    return records_df.select(*other_columns, "header", record_no, *cells)

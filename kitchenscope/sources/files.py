"""I/O for Parquet tables, whole files and small JSON documents on Hadoop-compatible storage."""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kitchenscope.errors import InputError
from kitchenscope.functions.columns import named

# A listing of this many paths takes tens of megabytes; larger listings use a shuffle join.
MAX_BROADCAST_FILES = 250_000

# Scans between these sizes are repartitioned across all cores, in blocks of 2^5 rows.
_MIN_REPARTITION_BYTES = 256 * 2**10
_SPARK_SPLIT_THRESHOLD_BYTES = 16 * 2**20
_ROW_BLOCK_BITS = 5

_URI_SCHEME_PATTERN = r"^[^/]*:/+"

# Matches names that do not start with a Spark output prefix: "_", "." or "part-".
_NON_SPARK_FILES_GLOB = "{[^_.p],p[^a],pa[^r],par[^t],part[^-]}*"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern, sorted by path."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path, or any match of a glob pattern, exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_subpath(spark: SparkSession, path: str, parent_dir: str) -> bool:
    """Return whether `path` is `parent_dir` or one of its descendants."""

    def qualify_path(raw_path: str) -> str:
        fs, hadoop_path = resolve_hadoop_path(spark, raw_path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    return qualify_path(path).startswith(qualify_path(parent_dir))


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a Parquet file or directory, based on file extensions."""
    if path.rstrip("/").endswith(".parquet"):
        return True
    return any(exists(spark, f"{path}/{subdir}*.parquet") for subdir in ("", "*=*/"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, such as fitted parameters, overwriting it if it exists."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by `write_json`; return None if it is missing or truncated."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    try:
        return json.loads(read_bytes(spark, path)) if fs.exists(hadoop_path) else None
    except json.JSONDecodeError:
        return None


def find_first_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Return the URI of the first non-empty data file, or None. Directories are listed lazily."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)

    def iter_data_files(entries: Iterable[Any]) -> Iterator[str]:
        for entry in entries:
            if entry.isDirectory():
                children = fs.listStatus(entry.getPath())
                yield from iter_data_files(
                    f for f in children if f.getPath().getName()[0] not in "_."
                )
            elif entry.getLen():
                yield entry.getPath().toUri().toString()

    return next(iter_data_files(fs.globStatus(hadoop_path) or []), None)


def make_head_reader(spark: SparkSession, num_bytes: int) -> Callable[[str], bytes]:
    """Return a function that reads the first `num_bytes` decompressed bytes from a file URI."""
    hadoop = spark._jvm.org.apache.hadoop
    conf = spark._jsc.hadoopConfiguration()
    to_hadoop_path = hadoop.fs.Path
    codecs = hadoop.io.compress.CompressionCodecFactory(conf)

    def read_head(file: str) -> bytes:
        path = to_hadoop_path(unquote(file))
        codec = codecs.getCodec(path)
        stream = path.getFileSystem(conf).open(path)
        with closing(
            codec.createInputStream(stream) if codec else stream
        ) as input_stream:
            return bytes(input_stream.readNBytes(num_bytes))

    return read_head


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_size_if_few_files(scan_df: DataFrame) -> int:
    """Return the total input size in bytes if there are fewer files than cores, otherwise 0."""
    spark = scan_df.sparkSession
    files = scan_df.inputFiles()
    if len(files) >= spark.sparkContext.defaultParallelism:
        return 0
    resolved_paths = (resolve_hadoop_path(spark, unquote(file)) for file in files)
    return sum(
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    )


def repartition_small_scan(df: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition a Parquet scan across all cores if Spark would run it as a single task.

    Parsing raw text costs far more than scanning it. Rows are shuffled in small contiguous blocks
    to keep partial aggregation effective. An input large enough to be split is never shuffled.
    """
    if not _MIN_REPARTITION_BYTES < size_bytes < _SPARK_SPLIT_THRESHOLD_BYTES:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        num_cores, F.shiftright("_metadata.row_index", _ROW_BLOCK_BITS)
    )


def read_text_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of raw text, repartitioning small inputs for parallel parsing."""
    scan_df = spark.read.parquet(path)
    return repartition_small_scan(scan_df, get_size_if_few_files(scan_df))


def build_file_listing(spark: SparkSession, files: Iterable[str]) -> DataFrame:
    """Build a lookup table from `_file_path` to a zero-based `_file_id` assigned in path order."""
    paths = sorted(map(_strip_scheme, files))
    listing_df = create_small_dataframe(
        spark, enumerate(paths), "_file_id bigint, _file_path string"
    )
    return F.broadcast(listing_df) if len(paths) <= MAX_BROADCAST_FILES else listing_df


def is_from_files(files: Iterable[str]) -> Column:
    """Return a predicate for rows read from these URIs. Filtering on it prunes all other files."""
    return _source_path_column().isin([*map(_strip_scheme, files)])


def _strip_scheme(file: str) -> str:
    return re.sub(_URI_SCHEME_PATTERN, "/", file)


def _source_path_column() -> Column:
    return F.regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, "/")


def with_source_file(scan_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Join each row of a file scan to its source file's entry from `build_file_listing`."""
    df = scan_df.withColumn("_file_path", _source_path_column()).join(
        listing_df, "_file_path", "left"
    )
    unlisted_error = F.raise_error(
        F.concat(F.lit("a scanned file is not listed: "), "_file_path")
    )
    return df.withColumn("_file_id", F.coalesce("_file_id", unlisted_error))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read whole UTF-8 files as rows of `file_id`, `file_name` and `content`.

    `path` is a file, a directory, a glob pattern or a Parquet table with those columns.
    """
    if is_parquet(spark, path):
        return spark.read.parquet(path)
    scan_df = spark.read.format("binaryFile").load(path)
    listing_df = build_file_listing(spark, scan_df.inputFiles())
    non_empty_df = with_source_file(scan_df, listing_df).select(
        "_file_id", "_file_path", "content"
    )
    # The scan skips zero-byte files, so recover them from the listing.
    empty_df = listing_df.join(non_empty_df, "_file_id", "left_anti")
    return non_empty_df.unionByName(empty_df, allowMissingColumns=True).select(
        F.col("_file_id").alias("file_id"),
        F.col("_file_path").alias("file_name"),
        F.coalesce(F.col("content").cast("string"), F.lit("")).alias("content"),
    )


def write_output(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options: Any,
) -> None:
    """Overwrite previous Spark output at `path`. Raise `InputError` if it holds anything else."""
    spark = df.sparkSession
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    other_paths = glob_paths(spark, f"{path}/{_NON_SPARK_FILES_GLOB}")
    if fs.isFile(hadoop_path) or any(
        "=" not in other.rpartition("/")[2] for other in other_paths
    ):
        raise InputError(
            f"{path} holds something other than an earlier output; not replacing it"
        )
    writer = df.write.mode("overwrite").partitionBy(*partition_by).format(file_format)
    writer.options(partitionOverwriteMode="static", **options).save(path)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet, creating directories and overwriting previous output, then read it back."""
    write_output(df, path, "parquet", partition_by)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*map(named, df.columns)) if partition_by else stored_df

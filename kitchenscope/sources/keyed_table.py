"""A merge-on-read Parquet table whose upsert cost scales with the change, not the table size.

Every write goes to a new numbered directory, `000001-full` or `000002-changes`, and is committed
only once Spark writes its `_SUCCESS` marker. Partial writes are therefore invisible, and files that
readers may be using are never modified. A table supports only one writer at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenscope.errors import InputError
from kitchenscope.functions.columns import named
from kitchenscope.operators.skew import broadcast_or_salted_join, salted_join
from kitchenscope.schemas import INSPECTION_KEY
from kitchenscope.sources.files import (
    exists,
    resolve_hadoop_path,
    glob_paths,
    read_json,
    write_json,
)

# Each incremental commit slows reads, so compact into a full snapshot after this many.
MAX_CHANGE_FOLDERS = 16

_COMMIT_DIR_GLOB = "[0-9]*-{full,changes}"
_KEYS_FILE = "_keys.json"


@dataclass(frozen=True)
class KeyedTable:
    """A table in which later writes replace all earlier rows that have the same non-null `keys`.

    With a `version` column, each key keeps its highest-version rows regardless of write order;
    null versions sort lowest. With a `partition` column, which must be determined by the key,
    reads that filter on it benefit from partition pruning.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    version: str | None = None
    partition: str | None = None
    _written: set[int] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_folders())

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current rows. `key_filter` selects a subset of keys before merging changes."""
        commit_dfs = self._writes()
        if not commit_dfs:
            raise InputError(f"no finished table at {self.path}")
        rows = _union_by_name(commit_dfs)
        if key_filter:
            rows = key_filter(rows)
        columns = [named(name) for name in rows.columns if name != "_write"]
        if len(commit_dfs) > 1:
            latest_df = (
                _union_by_name(commit_dfs[1:])
                .groupBy(*self.keys)
                .agg(F.max("_write").alias("_last"))
            )
            is_current = F.col("_write") == F.coalesce("_last", "_write")
            rows = broadcast_or_salted_join(rows, latest_df, self.keys, "left").filter(
                is_current
            )
        return rows.select(*columns)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with `rows`."""
        self._write(rows, "full")

    def upsert(self, rows: DataFrame) -> None:
        """Replace the rows of existing keys and insert new keys. This operation is idempotent."""
        self.put(self.newest(rows) if self.version else rows)

    def put(self, rows: DataFrame) -> None:
        """Upsert rows known to be the latest for their keys, skipping the version check."""
        num_commits = len(self._live_folders())
        self._write(rows, "changes" if num_commits else "full")
        if num_commits >= MAX_CHANGE_FOLDERS:
            self.replace(self.read())

    def newest(self, rows: DataFrame) -> DataFrame:
        """Return the input rows not superseded by a higher version in `rows` or in the table."""
        # Rows that were never restated have a null version and are skipped via Parquet statistics.
        versioned_df = _union_by_name([rows, *self._writes()]).filter(
            F.col(self.version).isNotNull()
        )
        keys_df = rows.select(*self.keys).distinct()
        candidates_df = broadcast_or_salted_join(
            versioned_df, keys_df, self.keys, "left_semi"
        )
        max_version_df = candidates_df.groupBy(*self.keys).agg(
            F.max(self.version).alias("_highest")
        )
        is_latest = F.col(self.version).eqNullSafe(F.col("_highest"))
        joined_df = salted_join(rows, max_version_df, self.keys, "left")
        return joined_df.filter(is_latest).select(*map(named, rows.columns))

    def obsolete_folders(self) -> list[str]:
        """List the directories that new readers no longer use, for a retention job to delete."""
        live_dirs = self._live_folders()
        older_dirs = [
            path
            for path in self._all_folders()
            if live_dirs
            and _parse_commit_number(path) < _parse_commit_number(live_dirs[-1])
        ]
        return [path for path in older_dirs if path not in live_dirs]

    def purge(self) -> list[str]:
        """Compact the table into one snapshot and return the remaining obsolete directories.

        Obsolete directories written by this instance are deleted. Those from earlier runs are only
        listed, as they may still have readers. An interrupted purge is safe to retry.
        """
        if len(self._live_folders()) != 1:
            self.replace(self.read())
        for folder in self.obsolete_folders():
            if _parse_commit_number(folder) in self._written:
                fs, hadoop_path = resolve_hadoop_path(self.spark, folder)
                fs.delete(hadoop_path, True)
        return self.obsolete_folders()

    def _all_folders(self) -> list[str]:
        return glob_paths(self.spark, f"{self.path}/{_COMMIT_DIR_GLOB}")

    def _live_folders(self) -> list[str]:
        markers = glob_paths(self.spark, f"{self.path}/{_COMMIT_DIR_GLOB}/_SUCCESS")
        commits = sorted(
            (marker.rpartition("/")[0] for marker in markers), key=_parse_commit_number
        )
        snapshot_indices = [
            index for index, path in enumerate(commits) if path.endswith("-full")
        ]
        return commits[snapshot_indices[-1] :] if snapshot_indices else []

    def _writes(self) -> list[DataFrame]:
        return [
            self.spark.read.parquet(path).withColumn(
                "_write", F.lit(_parse_commit_number(path))
            )
            for path in self._live_folders()
        ]

    def _write(self, rows: DataFrame, commit_type: str) -> None:
        commit_number = (
            max(map(_parse_commit_number, self._all_folders()), default=0) + 1
        )
        folder = f"{self.path}/{commit_number:06d}-{commit_type}"
        if not self.exists():
            write_json(self.spark, f"{self.path}/{_KEYS_FILE}", list(self.keys))
        # An empty partitioned write would leave no file to infer the schema from.
        if self.partition and not rows.isEmpty():
            rows.hint("rebalance", self.partition).write.partitionBy(
                self.partition
            ).parquet(folder)
        else:
            rows.write.parquet(folder)
        self._written.add(commit_number)
        if not exists(self.spark, f"{folder}/_SUCCESS"):
            raise InputError(
                "keyed tables need an output committer that writes _SUCCESS markers"
            )


def stored_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the keyed table at `path` using the key columns it was written with."""
    return KeyedTable(
        spark, path, read_json(spark, f"{path}/{_KEYS_FILE}") or INSPECTION_KEY
    )


def read_current_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a plain or keyed Parquet table."""
    if exists(spark, f"{path}/{_COMMIT_DIR_GLOB}/_SUCCESS"):
        return stored_table(spark, path).read()
    return spark.read.parquet(path)


def _parse_commit_number(folder: str) -> int:
    return int(folder.rpartition("/")[2].partition("-")[0])


def _union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)

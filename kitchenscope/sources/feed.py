"""Fetch a paginated CSV endpoint in parallel into a DataFrame with one row per request."""

import csv
import io
import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kitchenscope.errors import InputError
from kitchenscope.schemas import FEED_RESPONSES_SCHEMA
from kitchenscope.sources.files import read_text_table
from kitchenscope.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes an offset and a page size; returns the HTTP status (None if no response) and the body.
Fetcher = Callable[[int, int], tuple[int | None, str | None]]

DEFAULT_PAGE_SIZE = 50_000


@dataclass(frozen=True)
class Endpoint:
    """A `Fetcher` for a URL that accepts the `$limit`, `$offset` and `$order` query parameters.

    Without a sort key such endpoints may repeat or skip records between pages.
    """

    url: str
    order_by: str = ":id"
    timeout_seconds: float = 60

    def __call__(self, offset: int, limit: int) -> tuple[int | None, str | None]:
        query = urlencode(
            {"$limit": limit, "$offset": offset, "$order": self.order_by}, safe="$:"
        )
        request_url = f"{self.url}{'&' if '?' in self.url else '?'}{query}"
        try:
            with urlopen(request_url, timeout=self.timeout_seconds) as response:
                return response.status, response.read().decode(
                    "utf-8", errors="replace"
                )
        except HTTPError as error:
            return error.code, str(error.reason)
        except (OSError, HTTPException) as error:
            return None, str(error)


@dataclass(frozen=True)
class Pull:
    """A single download of a feed. `parallel_requests` limits the load on the server."""

    fetch: Fetcher
    pull_id: int = 1
    page_size: int = DEFAULT_PAGE_SIZE
    parallel_requests: int = 8
    attempts: int = 3
    retry_seconds: float = 1

    def __post_init__(self) -> None:
        if min(self.page_size, self.parallel_requests, self.attempts) < 1:
            raise InputError(
                "page size, parallel requests and attempts must be at least 1"
            )

    def responses(self, spark: SparkSession, max_rows: int | None = None) -> DataFrame:
        """Fetch pages on the executors until a partial page, exhausted retries or `max_rows`.

        The feed's length is unknown, so pages are requested in batches that double in size. Each
        batch is materialized, so executor loss cannot change the responses seen downstream.
        """
        max_pages = -(-max_rows // self.page_size) if max_rows else sys.maxsize
        schema = StructType.fromDDL(f"{FEED_RESPONSES_SCHEMA}, is_last boolean")
        arrow_schema = to_arrow_schema(schema)
        responses_df, start = None, 0
        while True:
            end = min(2 * start + self.parallel_requests, max_pages)
            pages_df = spark.range(start, end, numPartitions=self.parallel_requests)
            batch_df = materialize(
                pages_df.mapInArrow(
                    lambda ids: self._fetch_run(ids, arrow_schema), schema
                )
            )
            responses_df = (
                batch_df if responses_df is None else responses_df.unionByName(batch_df)
            )
            if end == max_pages or not batch_df.where(F.col("is_last")).isEmpty():
                return responses_df.drop("is_last")
            start = end

    def _fetch_run(
        self, batches: Iterator[pa.RecordBatch], arrow_schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        """Fetch one partition's consecutive pages, stopping after a response marked `is_last`."""
        for page in [page for batch in batches for page in batch["id"].to_pylist()]:
            for values in self._try_page(page):
                response = dict(zip(arrow_schema.names, values, strict=True))
                yield pa.RecordBatch.from_pylist([response], arrow_schema)
                if response["is_last"]:
                    return

    def _try_page(self, page: int) -> Iterator[tuple]:
        offset = page * self.page_size
        for attempt in range(self.attempts):
            time.sleep(self.retry_seconds * (2**attempt - 1))
            status, body = self.fetch(offset, self.page_size)
            is_ok = status == HTTPStatus.OK
            is_last = (
                _count_records(body) < self.page_size
                if is_ok
                else attempt == self.attempts - 1
            )
            now = datetime.now(UTC).replace(tzinfo=None)
            page_id = page * self.attempts + attempt
            yield page_id, self.pull_id, offset, self.page_size, now, status, body, is_last
            if is_ok:
                return


def load_feed_responses(
    spark: SparkSession, feed: Pull | str, max_rows: int | None = None
) -> DataFrame:
    """Fetch responses from a live pull, or read recorded responses from a Parquet path."""
    if isinstance(feed, str):
        return read_text_table(spark, feed)
    return feed.responses(spark, max_rows)


def _count_records(body: str | None) -> int:
    csv.field_size_limit(2**31 - 1)
    reader = csv.reader(io.StringIO((body or "").strip(), newline=""))
    return max(sum(1 for row in reader if row) - 1, 0)

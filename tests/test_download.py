"""Test paginated downloads against a sequential reference. Pages and URLs are synthetic."""

import csv
import io
import random
from collections import defaultdict
from urllib.error import HTTPError

import pytest

from kitchenscope.errors import InputError
from kitchenscope.plans.download import DownloadReport, download, read_download
from kitchenscope.queries.feed import download_feed, download_row_cap, feed_pull_audit
from kitchenscope.schemas import FEED_COLUMNS, FEED_RESPONSES_SCHEMA
from kitchenscope.sources import feed
from kitchenscope.sources.feed import Endpoint, Pull
from tests.helpers import (
    create_arrow_table,
    assert_same_rows,
    load_table,
    collect_sorted_tuples,
)


def reference_pagination(responses, max_rows=None):
    """Return the expected records from complete pulls and an audit row for every pull."""
    pulls = defaultdict(list)
    for response in sorted(responses, key=lambda response: response["page_id"]):
        pulls[response["pull_id"]].append(response)
    rows, audits = [], []
    for pull_id, requests in sorted(pulls.items()):
        successful = [request for request in requests if request["http_status"] == 200]
        records, pages_read, complete = [], 0, False
        for offset, page in sorted(
            {resp["page_offset"]: resp for resp in successful}.items()
        ):
            if complete or offset != len(records):
                break
            body = page["body"] if (page["body"] or "").strip() else ""
            page_rows = list(csv.DictReader(io.StringIO(body, newline="")))
            records, pages_read = records + page_rows, pages_read + 1
            complete = len(page_rows) < page["page_limit"] or len(records) >= (
                max_rows or 2**63
            )
        rows += [
            {
                "pull_id": pull_id,
                "row_no": row_no,
                **{name: record.get(name) or None for name in FEED_COLUMNS},
            }
            for row_no, record in enumerate(
                records[: max_rows or None] if complete else []
            )
        ]
        audits.append(
            {
                "pull_id": pull_id,
                "responses": len(requests),
                "failed_responses": len(requests) - len(successful),
                "pages_read": pages_read,
                "rows_read": len(records),
                "complete": complete,
                "resume_offset": None if complete else len(records),
            }
        )
    return rows, audits


def test_recorded_pulls_match_reference(spark, any_data):
    responses = load_table(any_data, "feed_pages")
    rows, audits = reference_pagination(responses)
    assert rows
    assert_same_rows(download_feed(spark, any_data), rows)
    assert_same_rows(feed_pull_audit(spark, any_data), audits)
    assert_same_rows(
        download_row_cap(spark, any_data), reference_pagination(responses, 25)[0]
    )


def generate_edge_case_responses():
    """Generate pulls with gaps, overlaps, oversized pages, retries, blank bodies and pages past the end."""
    rng, responses = random.Random(3), []
    for pull_id in range(120):
        offset = 0
        for _ in range(rng.randint(1, 7)):
            size = rng.choice([2, 2, 2, 2, 3, 1, 0])
            body = "score,camis\n" + "".join(
                f'N/A,"{len(responses)}\n{n}"\n' for n in range(size)
            )
            responses.append(
                {
                    "page_id": len(responses),
                    "pull_id": pull_id,
                    "page_offset": offset,
                    "page_limit": 2,
                    "http_status": rng.choice([200] * 8 + [500, None]),
                    "body": body if size else rng.choice([body, None, "", " \n \n"]),
                }
            )
            offset += rng.choice([size] * 6 + [0, 1, 4])
    return responses


@pytest.mark.parametrize("max_rows", [0, 3])
def test_pagination_edge_cases_match_reference(spark, tmp_path, max_rows):
    responses = generate_edge_case_responses()
    rows, audits = reference_pagination(responses, max_rows)
    responses_df = spark.createDataFrame(
        create_arrow_table(responses, FEED_RESPONSES_SCHEMA), FEED_RESPONSES_SCHEMA
    )
    report = download(responses_df, str(tmp_path), max_rows)
    assert_same_rows(read_download(spark, str(tmp_path)), rows)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/pulls"), audits)
    complete_pulls = sum(audit["complete"] for audit in audits)
    assert report == DownloadReport(
        len(responses), len(rows), complete_pulls, 120 - complete_pulls
    )


def make_fake_pull(num_rows, broken_offset=None):
    def fetch(offset, limit):
        if offset == broken_offset:
            return 503, "busy"
        return 200, "camis\n" + "".join(
            f"{n}\n" for n in range(num_rows)[offset : offset + limit]
        )

    return Pull(fetch, page_size=2, parallel_requests=2, retry_seconds=0)


@pytest.mark.parametrize(
    ("size", "max_rows", "kept"), [(0, None, 0), (4, 0, 4), (13, None, 13), (9, 3, 3)]
)
def test_live_pull_stops_at_end_of_feed_or_row_limit(
    spark, tmp_path, size, max_rows, kept
):
    report = download(
        make_fake_pull(size).responses(spark, max_rows), str(tmp_path), max_rows
    )
    saved_rows = collect_sorted_tuples(
        read_download(spark, str(tmp_path)), "row_no", "camis"
    )
    assert saved_rows == [(n, str(n)) for n in range(kept)]
    assert (report.rows_saved, report.failed_pulls) == (kept, 0)


def test_failed_pull_overwrites_previous_output_with_empty_table(
    spark, tmp_path, caplog
):
    download(make_fake_pull(3).responses(spark), str(tmp_path))
    report = download(
        make_fake_pull(20, broken_offset=2).responses(spark), str(tmp_path)
    )
    assert report == DownloadReport(
        responses=4, rows_saved=0, complete_pulls=0, failed_pulls=1
    )
    assert read_download(spark, str(tmp_path)).isEmpty()
    assert "1 at offset 2" in caplog.text


def test_rejects_invalid_settings(spark, tmp_path):
    with pytest.raises(InputError, match="at least 1"):
        Pull(Endpoint("https://feed.invalid/rows.csv"), page_size=0)
    with pytest.raises(InputError, match="negative"):
        download(spark.createDataFrame([], FEED_RESPONSES_SCHEMA), str(tmp_path), -1)


def test_endpoint_requests_sorted_page_and_reports_failures(monkeypatch):
    calls = []

    class FakeResponse(io.BytesIO):
        status = 200

    outcomes = iter(
        [
            FakeResponse("é".encode()),
            HTTPError("", 429, "slow", {}, None),
            TimeoutError("late"),
        ]
    )

    def fake_urlopen(url, timeout):
        calls.append((url, timeout))
        outcome = next(outcomes)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(feed, "urlopen", fake_urlopen)
    fetch = Endpoint("https://feed.invalid/rows.csv?boro=1")
    assert [fetch(20, 10) for _ in range(3)] == [
        (200, "é"),
        (429, "slow"),
        (None, "late"),
    ]
    assert calls[0] == (f"{fetch.url}&$limit=10&$offset=20&$order=:id", 60)

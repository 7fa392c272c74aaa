"""Tests that streaming matches batch results with out-of-order input, restarts and replays."""

import csv
import io
import random
from pathlib import Path

import pytest

from kitchenscope.operators.cleaning import clean
from kitchenscope.queries.geography import SPATIAL_JOIN_COLUMNS
from kitchenscope.queries.inputs import load_cleaned_rows, read_table
from kitchenscope.queries.streams import stream_closure_alerts, stream_feed_pages
from kitchenscope.schemas import (
    FEED_COLUMNS,
    FEED_RESPONSES_SCHEMA,
    PULLED_ROWS_SCHEMA,
    RAW_ROWS_SCHEMA,
)
from kitchenscope.streaming import inspections, landing, pulls
from kitchenscope.streaming.runtime import StreamJob, read_file_stream
from tests.helpers import (
    create_arrow_table,
    assert_same_rows,
    at,
    load_table,
    collect_dicts,
    run_sql,
    save_table,
    collect_sorted_tuples,
)


@pytest.fixture
def job(tmp_path):
    return StreamJob(f"{tmp_path}/job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Write one input file per batch, then run the stream until all files are processed."""
    input_dir = tmp_path / "inbox"

    def run(start_query, schema, *batches):
        for batch in batches:
            save_table(input_dir, f"batch{len([*input_dir.glob('*')])}", batch, schema)
        start_query(
            read_file_stream(spark, str(input_dir), schema, files_per_batch=1)
        ).awaitTermination()

    return run


@pytest.fixture
def replay(deliver, job):
    """Stream rows in random order as three micro-batches, replaying the second after a restart."""

    def run(start_query, schema, rows):
        rows = random.Random(6).sample(rows, len(rows))
        deliver(start_query, schema, rows[0::3], rows[1::3])
        # Delete the commit log entry to simulate a crash just after the batch was written.
        for filename in ("1", ".1.crc"):
            Path(job.folder, "progress", "commits", filename).unlink()
        deliver(start_query, schema, rows[2::3])

    return run


def reference_ingested_records(responses):
    successful = sorted(
        (r for r in responses if r["http_status"] == 200), key=lambda r: r["page_id"]
    )
    for page in {(r["pull_id"], r["page_offset"]): r for r in successful}.values():
        records = csv.DictReader(io.StringIO((page["body"] or "").strip(), newline=""))
        for record_no, record in enumerate(records):
            metadata = {
                name: page[name] for name in ("pull_id", "page_offset", "page_id")
            }
            yield metadata | {"record_no": record_no} | {
                n: record.get(n) or None for n in FEED_COLUMNS
            }


def test_page_ingestion_matches_reference(spark, odd_data, job, replay):
    responses = load_table(odd_data, "feed_pages")
    replay(
        lambda stream: landing.ingest_pages(stream, job),
        FEED_RESPONSES_SCHEMA,
        responses,
    )
    expected = list(reference_ingested_records(responses))
    assert_same_rows(landing.read_ingested_records(spark, job), expected)
    assert_same_rows(stream_feed_pages(spark, odd_data), expected)


def test_empty_response_supersedes_older_records_regardless_of_arrival_order(
    spark, job, deliver
):
    def make_response(page_id, status, body):
        return {
            "page_id": page_id,
            "pull_id": 1,
            "page_offset": 0,
            "http_status": status,
            "body": body,
        }

    stale_and_failed = [
        make_response(2, 200, "camis\n2"),
        make_response(4, 500, "camis\n4"),
    ]
    batches = (
        [make_response(1, 200, "camis\n1")],
        [make_response(3, 200, "")],
        stale_and_failed,
    )
    deliver(
        lambda stream: landing.ingest_pages(stream, job),
        FEED_RESPONSES_SCHEMA,
        *batches,
    )
    assert landing.read_ingested_records(spark, job).isEmpty()
    assert collect_sorted_tuples(
        spark.read.parquet(f"{job.folder}/failures"), "page_id"
    ) == [(4,)]


def test_stream_cleaning_matches_batch(spark, odd_data, job, replay, either_size):
    areas_df = read_table(spark, odd_data, "zip_areas")
    rows = load_table(odd_data, "inspection_rows")
    replay(
        lambda stream: landing.clean_raw_stream(stream, job, areas_df),
        RAW_ROWS_SCHEMA,
        rows,
    )
    cleaned_df = spark.read.parquet(f"{job.folder}/cleaned").select(
        *SPATIAL_JOIN_COLUMNS
    )
    assert_same_rows(cleaned_df, run_sql("clean_with_boundaries", odd_data))


@pytest.mark.parametrize(
    ("keep", "table", "name"),
    [
        (inspections.keep_history, inspections.history_table, "establishment_history"),
        (inspections.keep_status, inspections.status_table, "stream_latest_status"),
        (inspections.keep_summary, inspections.summary_table, "zip_period_summary"),
    ],
)
def test_merges_inspections_across_batches(
    spark, odd_data, job, replay, keep, table, name
):
    replay(
        lambda stream: keep(clean(stream), job),
        RAW_ROWS_SCHEMA,
        load_table(odd_data, "inspection_rows"),
    )
    assert_same_rows(table(spark, job).read(), run_sql(name, odd_data))


def visit(row_seq, month, **fields):
    return {
        "row_seq": row_seq,
        "camis": "1",
        "inspection_date": f"2024-0{month}-01",
        **fields,
    }


def test_late_row_can_retract_current_grade(spark, job, deliver):
    batches = [visit(1, 1, grade="B"), visit(9, 2, grade="A")], [visit(5, 2, grade="P")]
    deliver(
        lambda stream: inspections.keep_status(clean(stream), job),
        RAW_ROWS_SCHEMA,
        *batches,
    )
    status_df = inspections.status_table(spark, job).read()
    actual = collect_sorted_tuples(
        status_df, "last_inspection_date", "letter_grade", "graded_at"
    )
    assert actual == [(at("2024-02-01"), "B", at("2024-01-01"))]


def test_summary_is_correct_after_every_batch(spark, job, deliver):
    """The second batch changes the index scale; the third preserves it but empties a monthly group."""
    rows = []
    for batch in (
        [visit(5, 1, zipcode="1", score="10"), visit(6, 2, zipcode="1", score="20")],
        [visit(1, 1, zipcode="2"), visit(7, 3, zipcode="1", score="90")],
        [visit(2, 2, zipcode="3"), visit(8, 4, zipcode="1", score="20")],
    ):
        deliver(
            lambda stream: inspections.keep_summary(clean(stream), job),
            RAW_ROWS_SCHEMA,
            batch,
        )
        rows += batch
        expected = run_sql(
            "zip_period_summary",
            tables={"inspection_rows": create_arrow_table(rows, RAW_ROWS_SCHEMA)},
        )
        assert_same_rows(inspections.summary_table(spark, job).read(), expected)


def test_recomputes_only_affected_months_when_scale_is_unchanged(spark, job, deliver):
    def start_query(stream):
        return inspections.keep_summary(clean(stream), job)

    deliver(
        start_query,
        RAW_ROWS_SCHEMA,
        [visit(n, n, zipcode="1", score=f"{n}0") for n in (1, 2, 3)],
    )
    # Corrupt the March inspections partition so the job fails if it reads it.
    [march_file] = Path(job.folder).glob(
        f"inspections/*/month={2024 * 12 + 3}/*.parquet"
    )
    march_file.write_bytes(b"x" * march_file.stat().st_size)
    deliver(
        start_query,
        RAW_ROWS_SCHEMA,
        [{**visit(9, 2, zipcode="1", score="20"), "camis": "2"}],
    )
    changes_df = spark.read.parquet(f"{job.folder}/summary/000002-changes")
    assert collect_sorted_tuples(changes_df, "period", "inspections") == [
        (at("2024-02-01"), 2)
    ]
    assert inspections.summary_table(spark, job).read().count() == 3


def test_emits_one_alert_per_closure_inspection(spark, odd_data, job, replay):
    rows = load_table(odd_data, "refresh_rows")
    replay(
        lambda stream: pulls.emit_closure_alerts(clean(stream), job),
        PULLED_ROWS_SCHEMA,
        rows,
    )
    cleaned_rows = run_sql(
        "clean_inspections",
        tables={"inspection_rows": create_arrow_table(rows, PULLED_ROWS_SCHEMA)},
    )
    closures = {
        (row["camis"], row["inspection_date"], row["row_seq"], row["zipcode"])
        for row in cleaned_rows
        if row["camis"]
        and row["inspection_date"]
        and "closed" in (row["action"] or "").lower()
    }
    for alerts_df in spark.read.parquet(f"{job.folder}/alerts"), stream_closure_alerts(
        spark, odd_data
    ):
        alerts = [tuple(alert.values()) for alert in collect_dicts(alerts_df)]
        assert alerts and set(alerts) <= closures
        assert sorted(alert[:2] for alert in alerts) == sorted(
            {closure[:2] for closure in closures}
        )


def test_scoring_reuses_initial_scale_after_restart(spark, odd_data, job, replay):
    baseline_df = load_cleaned_rows(spark, odd_data)
    baselines = iter([baseline_df, baseline_df.filter("score < 5")])
    rows = load_table(odd_data, "refresh_rows")
    replay(
        lambda stream: pulls.score_pulls(clean(stream), job, next(baselines)),
        PULLED_ROWS_SCHEMA,
        rows,
    )
    assert_same_rows(
        pulls.get_scores_table(spark, job).read(),
        run_sql("stream_score_refreshes", odd_data),
    )

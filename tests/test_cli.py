"""Test CLI commands end to end, running them in sequence as a user would."""

import shutil

import pytest

from kitchenscope.cli import main
from kitchenscope.plans.refresh import open_keyed_table
from kitchenscope.queries.inputs import read_table
from kitchenscope.sources.csv_files import write_csv
from kitchenscope.streaming.inspections import status_table
from kitchenscope.streaming.runtime import StreamJob
from tests.helpers import assert_same_rows, run_sql, collect_sorted_tuples


@pytest.fixture
def run(spark, small_data, tmp_path):
    """Return a CLI runner that expands `{data}` to the data directory and `{out}` to an empty one."""
    return lambda command: main(
        [arg.format(data=small_data, out=tmp_path) for arg in command.split()]
    )


def test_pipeline_from_csv_to_summary_model_map_and_series(
    spark, small_data, tmp_path, run
):
    raw_df = read_table(spark, small_data).orderBy("row_seq").drop("row_seq")
    write_csv(raw_df.toDF(*[f" {name}" for name in raw_df.columns]), f"{tmp_path}/raw")
    for command in (
        "clean --in {out}/raw --out {out}/cleaned",
        "history --in {out}/cleaned --out {out}/history --carry boro --weights 0.4 0.5 0.1",
        "summary --in {out}/history --out {out}/summary",
        "model --in {out}/history --out {out}/models --save-effects",
        "predict --in {out}/history --models {out}/models --out {out}/predicted",
        "map --in {out}/summary --out {out}/maps --boundaries {data}/zip_areas.parquet",
        "series --in {out}/summary --out {out}/plots --measure inspections",
        "refresh-history --base {out}/cleaned --in {data}/refresh_rows.parquet --out {out}/kept",
    ):
        assert run(command) == 0

    def read_output(name):
        return spark.read.parquet(f"{tmp_path}/{name}")

    assert_same_rows(read_output("summary"), run_sql("zip_period_summary", small_data))
    choropleth_df = read_output("maps/zip_hygiene").drop("geometry", "neighborhood")
    assert_same_rows(choropleth_df, run_sql("choropleth_table", small_data))
    assert read_output("predicted").groupBy().sum("residual").first()[
        0
    ] == pytest.approx(0, abs=1e-6)
    assert read_output("plots/time_series").count() == len(
        run_sql("zip_time_series", small_data)
    )
    refreshed_df = open_keyed_table(spark, f"{tmp_path}/kept").read().drop("pulled_at")
    assert_same_rows(refreshed_df, run_sql("refresh_scored_history", small_data))


def test_streams_inspections_from_csv_files(spark, small_data, tmp_path, run):
    write_csv(read_table(spark, small_data).repartition(2), f"{tmp_path}/inbox")
    assert (
        run(
            "stream-inspections --keep status --format csv --in {out}/inbox --out {out}/job"
        )
        == 0
    )
    status_df = status_table(spark, StreamJob(f"{tmp_path}/job")).read()
    assert_same_rows(status_df, run_sql("stream_latest_status", small_data))


@pytest.mark.parametrize(
    ("line", "output"),
    [
        (
            "run --feed {data}/feed_pages.parquet --max-rows 25",
            "neighborhood_aggregates.parquet",
        ),
        ("clean-exports --in {data}/export_files.parquet", ""),
        ("quarantine --in {data}/inspection_rows.parquet", ""),
        ("boundaries --in {data}/plane_areas.parquet --crs EPSG:2263", "boundaries"),
        ("backfill --in {out}/cleaned --archive {out}/cleaned", ""),
        ("scale --in {out}/cleaned", "statistics"),
        ("refresh-rows --base {out}/cleaned --in {out}/pulls", "000002-changes"),
        ("stream-pages --in {data}/feed_pages*", "pages/000001-full"),
        ("stream-clean --in {data}/inspection_rows*", "cleaned"),
        ("stream-alerts --in {out}/pulls --format csv", "alerts"),
        (
            "stream-scores --in {data}/refresh_rows* --baseline {out}/cleaned",
            "scores/000001-full",
        ),
        (
            "learn --model next-score --in {out}/cleaned --models {out}/m --cutoff 2024-01-01",
            "",
        ),
        ("segment --in {out}/cleaned --models {out}/m", ""),
    ],
)
def test_other_commands_write_non_empty_output(
    spark, small_data, tmp_path, run, line, output
):
    if "{out}/cleaned" in line:
        assert run("clean --in {data}/inspection_rows.parquet --out {out}/cleaned") == 0
    if "{out}/pulls" in line:
        write_csv(read_table(spark, small_data, "refresh_rows"), f"{tmp_path}/pulls")
    assert run(line + " --out {out}/result") == 0
    assert not spark.read.parquet(f"{tmp_path}/result/{output}").isEmpty()


def test_download_with_incomplete_pulls_fails_but_records_can_be_cleaned(
    spark, tmp_path, run
):
    assert run("download --feed {data}/feed_pages.parquet --out {out}/raw") == 1
    assert run("clean --in {out}/raw/records --out {out}/cleaned") == 0
    complete_pulls_df = spark.read.parquet(f"{tmp_path}/raw/pulls").filter(
        "complete AND rows_read > 0"
    )
    cleaned_counts_df = (
        spark.read.parquet(f"{tmp_path}/cleaned").groupBy("pull_id").count()
    )
    assert collect_sorted_tuples(cleaned_counts_df) == collect_sorted_tuples(
        complete_pulls_df, "pull_id", "rows_read"
    )


def test_runs_named_query(spark, small_data, tmp_path, run):
    assert run("query keyword_hits --in {data} --out {out}/hits") == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/hits"), run_sql("keyword_hits", small_data)
    )


def test_invalid_input_logs_error_and_returns_nonzero_exit_code(run, caplog):
    assert run("history --in {data}/audit_panel.parquet --out {out}/history") == 1
    assert "missing columns: inspection_date, score" in caplog.text


def test_output_never_overwrites_input(small_data, tmp_path, run, caplog):
    shutil.copy(f"{small_data}/inspection_rows.parquet", tmp_path)
    assert run("clean --in {out}/inspection_rows.parquet --out {out}/") == 1
    assert "lies in the output" in caplog.text
    assert (tmp_path / "inspection_rows.parquet").exists()

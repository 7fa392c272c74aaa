"""End-to-end tests for the main jobs, covering outputs, reruns and restarts."""

import json
from pathlib import Path

import pytest

from kitchenscope.errors import InputError
from kitchenscope.operators.cleaning import clean
from kitchenscope.operators.scoring import Weights
from kitchenscope.plans import end_to_end
from kitchenscope.plans.analysis import analyze
from kitchenscope.plans.boundaries import BoundarySource
from kitchenscope.plans.cleaning import write_cleaned, write_quarantine
from kitchenscope.plans.end_to_end import run_pipeline
from kitchenscope.queries.inputs import load_cleaned_rows, read_table
from kitchenscope.schemas import RAW_ROWS_SCHEMA
from kitchenscope.sources.scratch import CHECKPOINT_SETTING, materialize, scratch_scope
from tests.helpers import (
    BOUNDARY_SCHEMA,
    create_arrow_table,
    assert_same_rows,
    boundary,
    make_box_ring,
    load_table,
    add_row_seq,
    create_raw_df,
    run_sql,
    save_table,
    spark_settings,
    summarize_spatial_join_with_sql,
    collect_sorted_tuples,
)
from tests.test_download import reference_pagination


@pytest.fixture
def boundaries(small_data):
    return BoundarySource(f"{small_data}/zip_areas.parquet")


def test_analysis_writes_all_outputs_and_rerun_overwrites_them(
    spark, small_data, boundaries, tmp_path
):
    report = analyze(load_cleaned_rows(spark, small_data), str(tmp_path), boundaries)
    series = run_sql("zip_time_series", small_data)
    mean_col = "mean_hygiene_index"
    outputs = {
        "establishment_history": (
            run_sql("scored_history", small_data),
            "hygiene_index",
        ),
        "neighborhood_aggregates": (
            run_sql("zip_period_summary", small_data),
            mean_col,
        ),
        "model": (
            spark.read.parquet(f"{tmp_path}/models/coefficients").collect(),
            "estimate",
        ),
        "map": (run_sql("choropleth_table", small_data), mean_col),
        "time_series": (series, mean_col),
    }
    assert collect_sorted_tuples(report) == [
        (
            name,
            "ok",
            len(rows),
            pytest.approx(sum(row[column] or 0 for row in rows), 1e-9),
        )
        for name, (rows, column) in sorted(outputs.items())
    ]
    assert (tmp_path / "plots/time_series" / f"zipcode={series[0]['zipcode']}").is_dir()
    features = [
        json.loads(line)
        for (line,) in spark.read.text(f"{tmp_path}/maps/features").collect()
    ]
    assert len(features) == len(outputs["map"][0])

    single_row_df = clean(
        create_raw_df(
            spark, [{"camis": "1", "inspection_date": "2024-01-01", "score": "3"}]
        )
    )
    assert collect_sorted_tuples(
        analyze(single_row_df, str(tmp_path), BoundarySource(f"{tmp_path}/absent"))
    ) == [
        ("establishment_history", "ok", 1, 0),
        ("map", "skipped", None, None),
        ("model", "failed", None, None),
        ("neighborhood_aggregates", "ok", 0, None),
        ("time_series", "skipped", None, None),
    ]
    for output_dir in ("models/coefficients", "maps/zip_hygiene", "plots/time_series"):
        assert spark.read.parquet(f"{tmp_path}/{output_dir}").isEmpty()
    assert spark.read.text(f"{tmp_path}/maps/features").isEmpty()


def test_analysis_continues_after_map_failure(spark, small_data, tmp_path):
    no_geometry = BoundarySource(f"{small_data}/audit_panel.parquet")
    report = analyze(load_cleaned_rows(spark, small_data), str(tmp_path), no_geometry)
    assert collect_sorted_tuples(
        report.filter("status <> 'ok'"), "output", "status"
    ) == [("map", "failed")]


def test_analysis_checks_columns_before_writing(spark, tmp_path):
    with pytest.raises(InputError, match="grade, action"):
        analyze(
            clean(create_raw_df(spark, [])).drop("grade", "action"),
            f"{tmp_path}/results",
        )
    assert not (tmp_path / "results").exists()


def test_restart_skips_completed_stages(
    spark, small_data, boundaries, tmp_path, monkeypatch
):
    def run(**settings):
        feed_path = f"{small_data}/feed_pages.parquet"
        return run_pipeline(spark, feed_path, str(tmp_path), boundaries, **settings)

    def interrupt_write(cleaned, path, weights):
        Path(path, "part-0.parquet").write_text("made up: a file cut short")
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(end_to_end, "write_history", interrupt_write)
        run()
    completed_files = {
        *tmp_path.glob("raw/**/part-*"),
        *tmp_path.glob("cleaned.parquet/part-*"),
    }

    summary, stage_results = run()
    assert completed_files and all(file.exists() for file in completed_files)
    records, audits = reference_pagination(load_table(small_data, "feed_pages"))
    raw_table = create_arrow_table(add_row_seq(records), RAW_ROWS_SCHEMA)
    assert_same_rows(
        summary, summarize_spatial_join_with_sql(small_data, inspection_rows=raw_table)
    )
    download_counts, clean_counts, _, summary_counts = (
        stage.counts for stage in stage_results
    )
    assert download_counts["rows_saved"] == clean_counts["rows_in"] == len(records)
    assert download_counts["failed_pulls"] == sum(
        not audit["complete"] for audit in audits
    )
    assert summary_counts["rows_out"] == summary.count()

    _, reweighted_results = run(weights=Weights(1, 0, 0))
    reused = [
        old == new for old, new in zip(stage_results, reweighted_results, strict=True)
    ]
    assert reused == [True, True, False, False]


def test_loaded_rows_are_counted_once_where_boundaries_overlap(
    spark, tmp_path, either_size
):
    areas = [boundary(n, "1", [make_box_ring(0, 0, 2 + n, 2)]) for n in range(3)]
    source = BoundarySource(save_table(tmp_path, "areas", areas, BOUNDARY_SCHEMA))
    raw_df = create_raw_df(
        spark, [{"longitude": x, "latitude": "1"} for x in ("1", "1", "3.5", "9", None)]
    )
    for df, expected_counts in (raw_df, (5, 9)), (create_raw_df(spark, []), (0, 0)):
        result = write_cleaned(df, f"{tmp_path}/cleaned", source)
        assert (result.rows_loaded, result.table.count()) == expected_counts


def test_cleaning_falls_back_to_source_zips_without_boundaries_or_coordinates(
    spark, small_data, boundaries, tmp_path, caplog
):
    raw_df = read_table(spark, small_data)
    path = f"{tmp_path}/new/folder/cleaned"
    missing_source = BoundarySource(f"{tmp_path}/absent")
    for df, source in (raw_df, missing_source), (raw_df.drop("latitude"), boundaries):
        caplog.clear()
        result = write_cleaned(df, path, source)
        assert result.rows_loaded == raw_df.count()
        assert_same_rows(result.table, clean(df))
        assert "keeping the stated ZIPs" in caplog.text
    with pytest.raises(InputError, match="geometry"):
        write_cleaned(raw_df, path, BoundarySource(f"{small_data}/audit_panel.parquet"))


def test_quarantine_preserves_raw_values(spark, tmp_path):
    raw_df = create_raw_df(spark, [{"camis": "N/A", "grade": " a ", "score": "12d"}])
    quarantined_df = write_quarantine(raw_df, str(tmp_path))
    assert_same_rows(quarantined_df.drop("reason"), raw_df)


def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "paper.txt").write_text("keep")
    for path in tmp_path, tmp_path / "paper.txt":
        with pytest.raises(InputError, match="not replacing it"):
            write_cleaned(create_raw_df(spark, []), str(path))
    assert (tmp_path / "paper.txt").read_text() == "keep"


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_tables(
    spark, tmp_path
):
    (tmp_path / "not-ours").mkdir()
    legacy_conf = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    checkpoint_conf = {CHECKPOINT_SETTING: str(tmp_path)}
    with spark_settings(spark, legacy_conf), spark_settings(spark, checkpoint_conf):
        with scratch_scope(spark):
            assert all(
                str(tmp_path) in file
                for file in materialize(spark.range(3)).inputFiles()
            )
    assert [path.name for path in tmp_path.iterdir()] == ["not-ours"]

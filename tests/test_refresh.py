"""Tests for keyed tables and merges, covering out-of-order pulls, replays and failed writes."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from kitchenscope.cli import main
from kitchenscope.errors import InputError
from kitchenscope.operators.cleaning import clean
from kitchenscope.plans.refresh import (
    merge_history,
    merge_rows,
    open_keyed_table,
    overwrite_history,
    overwrite_rows,
)
from kitchenscope.queries.inputs import load_cleaned_rows
from kitchenscope.queries.refresh import purge_replaced_rows
from kitchenscope.schemas import PULLED_ROWS_SCHEMA
from kitchenscope.sources import keyed_table
from kitchenscope.sources.files import create_small_dataframe
from kitchenscope.sources.keyed_table import KeyedTable, read_current_rows, stored_table
from tests.helpers import (
    assert_same_rows,
    at,
    create_raw_df,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_dataframe(
        spark, pairs, "key string, version int"
    )


def test_upsert_replaces_all_rows_for_matching_keys(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    with pytest.raises(InputError, match="no finished table"):
        table.read()
    table.upsert(rows(("a", 5), ("a", 6), ("b", 1)))
    table.upsert(rows(("a", 1), ("c", 1), ("c", 1)))
    table.upsert(rows())
    assert collect_sorted_tuples(table.read()) == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
        ("c", 1),
    ]
    table.replace(rows(("z", 0)))
    assert collect_sorted_tuples(table.read()) == [("z", 0)]


def test_compaction_preserves_highest_version(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_FOLDERS", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"], "version")
    for batch in [
        [("a", None), ("b", None)],
        [("a", 3), ("a", 2)],
        [("c", 1)],
        [("a", 1), ("c", 2)],
    ]:
        table.upsert(rows(*batch))
    assert collect_sorted_tuples(table.read()) == [("a", 3), ("b", None), ("c", 2)]
    names = [Path(folder).name for folder in table.obsolete_folders()]
    assert names == ["000001-full", "000002-changes", "000003-changes"]


def test_read_ignores_uncommitted_writes(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(rows(("a", 1)))
    with pytest.raises(SparkRuntimeException):
        table.upsert(
            spark.range(1).selectExpr(
                "'a' AS key", "int(raise_error('stop')) AS version"
            )
        )
    (tmp_path / "000007-changes").mkdir()
    (tmp_path / "000007-changes" / "part-0.parquet").write_text(
        "made up: a file cut short"
    )
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.upsert(rows(("a", 2)))
    assert collect_sorted_tuples(table.read()) == [("a", 2)]


def make_out_of_order_pulls(spark, data_dir):
    df = load_cleaned_rows(spark, data_dir, "refresh_rows")
    is_recent = F.month("pulled_at") > 2
    return [
        df.filter(is_recent),
        df.filter(~is_recent),
        df.filter(F.month("pulled_at") < 4),
    ]


def test_merge_rows_is_idempotent_and_order_independent(spark, odd_data, tmp_path):
    table = open_keyed_table(spark, str(tmp_path))
    dropped_count = overwrite_rows(load_cleaned_rows(spark, odd_data), table)
    cleaned = run_sql("clean_inspections", odd_data)
    assert dropped_count == sum(
        None in (row["camis"], row["inspection_date"]) for row in cleaned
    )
    for batch_df in make_out_of_order_pulls(spark, odd_data):
        merge_rows(batch_df, table)
    expected = run_sql("upsert_refreshed_rows", odd_data)
    assert_same_rows(table.read().select(*expected[0]), expected)


def test_merge_history_is_idempotent_and_order_independent(
    spark, medium_data, tmp_path
):
    table = open_keyed_table(spark, str(tmp_path))
    overwrite_history(load_cleaned_rows(spark, medium_data), table)
    for batch_df in make_out_of_order_pulls(spark, medium_data):
        merge_history(batch_df, table)
    assert_same_rows(
        table.read().drop("pulled_at"), run_sql("refresh_scored_history", medium_data)
    )


def test_late_arriving_inspection_rewrites_only_affected_rows(spark, tmp_path):
    def make_record(camis, month, score):
        return {"camis": camis, "inspection_date": f"2024-0{month}-01", "score": score}

    table = open_keyed_table(spark, str(tmp_path))
    overwrite_history(
        clean(
            create_raw_df(
                spark,
                [
                    make_record("a", 1, "0"),
                    make_record("a", 3, "5"),
                    make_record("b", 1, "9"),
                ],
            )
        ),
        table,
    )
    late_record = {**make_record("a", 2, "5"), "pulled_at": at("2025-01-09")}
    merge_history(clean(create_raw_df(spark, [late_record], PULLED_ROWS_SCHEMA)), table)
    changes_df = spark.read.parquet(f"{tmp_path}/000002-changes")
    assert collect_sorted_tuples(
        changes_df, "camis", "inspection_number", "days_since_prev"
    ) == [
        ("a", 2, 31),
        ("a", 3, 29),
    ]
    outlier_record = {**make_record("c", 1, "99"), "pulled_at": at("2025-01-16")}
    merge_history(
        clean(create_raw_df(spark, [outlier_record], PULLED_ROWS_SCHEMA)), table
    )
    assert spark.read.parquet(f"{tmp_path}/000003-full").count() == 5


def test_analysis_of_refreshed_table_matches_full_rebuild(spark, small_data, tmp_path):
    for command in (
        f"clean --in {small_data}/inspection_rows.parquet --out {tmp_path}/base",
        f"refresh-rows --base {tmp_path}/base --in {small_data}/refresh_rows.parquet"
        f" --out {tmp_path}/merged",
        f"analyze --in {tmp_path}/merged --out {tmp_path}/results",
    ):
        assert main(command.split()) == 0
    history = spark.read.parquet(f"{tmp_path}/results/establishment_history.parquet")
    assert_same_rows(history, run_sql("refresh_scored_history", small_data))


def test_purge_deletes_own_folders_and_reports_preexisting_ones(
    spark, tmp_path, rows, capsys
):
    KeyedTable(spark, str(tmp_path), ["key"]).upsert(rows(("a", 1), ("b", 1)))
    table = stored_table(spark, str(tmp_path))
    table.upsert(rows(("a", 2)))
    for _ in range(2):
        assert [Path(folder).name for folder in table.purge()] == ["000001-full"]
        assert sorted(path.name for path in tmp_path.glob("0*")) == [
            "000001-full",
            "000003-full",
        ]
        assert collect_sorted_tuples(read_current_rows(spark, str(tmp_path))) == [
            ("a", 2),
            ("b", 1),
        ]
    assert main(["compact", "--in", str(tmp_path)]) == 0
    assert capsys.readouterr().out.strip().endswith("/000001-full")


def test_purge_leaves_only_current_rows_on_disk(spark, odd_data):
    current_rows = run_sql("upsert_refreshed_rows", odd_data)
    report = collect_dicts(purge_replaced_rows(spark, odd_data))
    retained_counts = Counter({row["pulled_at"]: row["kept_rows"] for row in report})
    assert retained_counts == Counter(row["pulled_at"] for row in current_rows)
    inspection_keys = {(row["camis"], row["inspection_date"]) for row in current_rows}
    assert sum(row["kept_inspections"] for row in report) == len(inspection_keys)
    assert sum(row["replaced_rows"] for row in report) > 0

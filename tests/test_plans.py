"""Tests for the physical plan properties that determine performance at scale."""

import re
from itertools import product

import pytest

from kitchenscope.operators.cleaning import clean
from kitchenscope.operators.history import aggregate_inspections
from kitchenscope.operators.skew import deduplicate_by_key
from kitchenscope.operators.spatial import (
    assign_zips,
    index_boundaries,
    locate_inspections,
)
from kitchenscope.queries import areas, findings
from kitchenscope.queries.inputs import read_table
from kitchenscope.schemas import RAW_ROWS_SCHEMA
from kitchenscope.sources.files import create_small_dataframe
from kitchenscope.streaming.runtime import read_file_stream
from tests.helpers import assert_same_rows, boundary, create_boundary_df, make_box_ring


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def cleaned(spark, small_data):
    return clean(spark.read.parquet(f"{small_data}/inspection_rows.parquet"))


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_shuffle_bytes(df):
    def sum_shuffle_bytes(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        metric = node.metrics().get("shuffleBytesWritten")
        child_seq = node.children()
        children = (child_seq.apply(i) for i in range(child_seq.size()))
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(sum_shuffle_bytes, children)
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


def test_cleaning_is_a_projection(cleaned, plan_of):
    assert set(parse_plan_operators(plan_of(cleaned))) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
    }


def test_aggregation_prunes_columns_and_preaggregates_before_single_shuffle(
    cleaned, plan_of
):
    plan = plan_of(aggregate_inspections(cleaned).select("score"))
    assert (
        parse_plan_operators(plan).count("Exchange") == 1 and "partial_min_by" in plan
    )
    columns = "row_seq:bigint,camis:string,inspection_date:string,score:string"
    assert f"ReadSchema: struct<{columns}>" in plan


def test_spatial_join_broadcasts_index_without_shuffle(
    spark, small_data, cleaned, plan_of
):
    grid = index_boundaries(read_table(spark, small_data, "zip_areas"))
    operators = parse_plan_operators(plan_of(assign_zips(cleaned, grid)))
    assert "BroadcastHashJoin" in operators and "Exchange" not in operators


def test_large_index_uses_salted_sort_merge_join(
    spark, small_data, cleaned, plan_of, as_if_huge
):
    plan = plan_of(
        assign_zips(
            cleaned, index_boundaries(read_table(spark, small_data, "zip_areas"))
        )
    )
    assert "SortMergeJoin" in plan and "_salt" in plan and "Broadcast" not in plan


def test_whole_rows_option_reduces_shuffle_bytes_for_large_index(
    spark, cleaned, as_if_huge
):
    grid = index_boundaries(
        create_boundary_df(
            spark, boundary(1, "10001", [make_box_ring(-74, 40, -73, 41)])
        )
    )
    baseline_df = assign_zips(cleaned, grid)
    compact_df = assign_zips(cleaned, grid, whole_rows=True)
    assert get_shuffle_bytes(compact_df) < 0.8 * get_shuffle_bytes(baseline_df)
    assert compact_df.dtypes == baseline_df.dtypes
    assert_same_rows(compact_df, baseline_df)


def test_compact_shuffle_is_lossless(spark, as_if_huge):
    # Synthetic values, including control characters and incomplete UTF-8 sequences.
    values = [
        None,
        b"",
        b" ",
        b"\x1e",
        b"a\x1fb",
        b"\0",
        b"\xc3",
        b"\xa9",
        "é\U0001f35c".encode(),
    ]
    binary_df = create_small_dataframe(
        spark, product(values, values), "a binary, b binary"
    )
    input_df = binary_df.selectExpr(
        "string(a) a", "string(b) `b.c`", "1d latitude", "1d longitude"
    )
    grid = index_boundaries(
        create_boundary_df(spark, boundary(1, "10001", [make_box_ring(0, 0, 2, 2)]))
    )
    joined_df = assign_zips(input_df, grid, whole_rows=True)
    assert_same_rows(joined_df.selectExpr("binary(a) a", "binary(`b.c`) b"), binary_df)


@pytest.mark.parametrize(
    "query", [areas.worst_establishments_per_zip, findings.top_violations_per_zip]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(
    spark, small_data, plan_of, query
):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query(spark, small_data)))


def test_locate_inspections_scans_and_shuffles_once(
    spark, small_data, cleaned, plan_of
):
    grid = index_boundaries(read_table(spark, small_data, "zip_areas"))
    plan = plan_of(locate_inspections(cleaned, grid, "neighborhood", ["score"]))
    assert (
        parse_plan_operators(plan).count("Exchange")
        == plan.count("ReadSchema: struct<row_seq")
        == 1
    )


def test_streaming_plans_mitigate_key_skew(spark, small_data, plan_of, as_if_huge):
    stream = clean(
        read_file_stream(spark, f"{small_data}/inspection_rows*", RAW_ROWS_SCHEMA)
    )
    grid = index_boundaries(read_table(spark, small_data, "zip_areas"))
    assert re.search(
        r"hashpartitioning\(_band.*_salt", plan_of(assign_zips(stream, grid))
    )
    operators = parse_plan_operators(plan_of(deduplicate_by_key(stream, ["camis"])))
    assert operators.index("MapInArrow") < operators.index("Exchange")

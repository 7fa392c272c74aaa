"""Helpers for building small tables and comparing results. Rows built in tests are synthetic."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kitchenscope.operators.skew import BROADCAST_SETTING, HOT_KEY_SETTING
from kitchenscope.queries.catalog import build_sql_statement
from kitchenscope.schemas import GEOMETRY_TYPE, RAW_ROWS_SCHEMA
from kitchenscope.sources.files import create_small_dataframe

BOUNDARY_SCHEMA = (
    f"boundary_id bigint, zipcode string, neighborhood string, geometry {GEOMETRY_TYPE}"
)

# Forces the large-scale code paths: keys with a few rows are split and broadcasts are disabled.
LARGE_SCALE_CONF = {
    HOT_KEY_SETTING: 3,
    BROADCAST_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
}

at = datetime.fromisoformat


@contextmanager
def spark_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def work_done(spark):
    """Yield a dict populated on exit with `rows_read` and `bytes_shuffled` for the block's jobs."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = {}
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]
    metrics["rows_read"] = sum(stage.inputRecords() for stage in stages)
    metrics["bytes_shuffled"] = sum(stage.shuffleWriteBytes() for stage in stages)


def create_arrow_table(records, schema):
    """Create an Arrow table from dicts, filling missing keys with null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schema))
    )


def add_row_seq(records):
    return [{"row_seq": row_seq, **record} for row_seq, record in enumerate(records, 1)]


def create_raw_df(spark, records, schema=RAW_ROWS_SCHEMA):
    """Create a DataFrame of raw feed rows from dicts, assigning `row_seq` in input order."""
    return spark.createDataFrame(
        create_arrow_table(add_row_seq(records), schema), schema
    )


def save_table(data_dir, name, records, schema):
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(records, schema), f"{data_dir}/{name}.parquet")
    return f"{data_dir}/{name}.parquet"


def load_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = create_small_dataframe(
        spark, enumerate(values), f"position int, value {data_type}"
    )
    return [
        row[0] for row in df.orderBy("position").select(function(df["value"])).collect()
    ]


def run_sql(query_name, data_dir=None, tables=None, **inputs):
    """Run a library SQL file in DuckDB on `data_dir` and extra Arrow `tables`, returning dicts."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet") if data_dir else []:
            file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
            connection.read_parquet(file_glob).create_view(path.stem)
        for table_name, table in (tables or {}).items():
            connection.register(table_name, table)
        result = connection.sql(build_sql_statement(query_name, **inputs))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def summarize_spatial_join_with_sql(data_dir, **tables):
    """Compute the ZIP summary in SQL over the spatial join, renumbered by row and boundary."""
    spatial_join_sql = f"""
        SELECT * REPLACE (row_number() OVER (ORDER BY row_seq, boundary_id) AS row_seq)
        FROM ({build_sql_statement("clean_with_boundaries")})
    """
    return run_sql(
        "zip_period_summary", data_dir, tables, clean_inspections=spatial_join_sql
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert DataFrames or lists of dicts match in any row order, with a tolerance for floats."""
    actual, expected = (
        collect_dicts(t) if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert actual_row.keys() == expected_row.keys()
        for name, value in expected_row.items():
            if isinstance(value, float) and actual_row[name] is not None:
                is_match = math.isclose(
                    actual_row[name], value, rel_tol=tolerance, abs_tol=tolerance
                )
            else:
                is_match = actual_row[name] == value
            assert (
                is_match
            ), f"{name} differs:\n got    {actual_row}\n wanted {expected_row}"


def _row_sort_key(row):
    values = [row[name] for name in sorted(row)]
    non_float_key = [
        "" if isinstance(value, float) else repr(value) for value in values
    ]
    return non_float_key, [
        round(value, 6) for value in values if isinstance(value, float)
    ]


def ring(*vertices):
    return [{"x": float(x), "y": float(y)} for x, y in (*vertices, vertices[0])]


def make_box_ring(left, bottom, right, top):
    return ring((left, bottom), (right, bottom), (right, top), (left, top))


def boundary(boundary_id, zipcode, *polygons, neighborhood=None):
    return {
        "boundary_id": boundary_id,
        "zipcode": zipcode,
        "neighborhood": neighborhood,
        "geometry": list(polygons) or None,
    }


def create_boundary_df(spark, *boundaries):
    return spark.createDataFrame(create_arrow_table(boundaries, BOUNDARY_SCHEMA))

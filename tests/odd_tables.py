"""Generate test tables with synthetic data quality issues, far more than the real feed has."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    "inspection_rows",
    "refresh_rows",
    "archive_rows",
    "feed_pages",
    "export_files",
    "audit_panel",
    "zip_areas",
    "plane_areas",
    "boundary_files",
    "parcel_files",
)

NON_NULLABLE_COLUMNS = {
    "pulled_at",
    "pull_id",
    "page_offset",
    "page_limit",
    "fetched_at",
    "file_name",
    "content",
}

EDGE_CASE_DATES = [
    "2021-03-14T02:30:00.000",
    "2021-03-13 02:45:00",
    "2021-11-07 01:30:00",
    "2020-02-29T23:59:59.999",
    "2023-02-30",
    "2021-01-01\n",
    "1900-01-01",
    "12/31/2031",
]
EDGE_CASE_VALUES = {
    "camis": ["", " ", "null", "9", "50000000", "\uff10", "\U0001f35c"],
    "inspection_date": EDGE_CASE_DATES,
    "visit_time": EDGE_CASE_DATES,
    "score": [".5", "7.", "1e999", "-3.25", "\t8\n", "0x10", "1E+1"],
    "grade": ["\u2003c\u3000", " n/a", " ", "None"],
    "zipcode": ["", " 1", "1/2", "\U0001f35c", "-12", "#N/A"],
    "violation_description": [
        'a "RISK",\r\nback\\slash\\',
        "ENCLOSURE",
        "no  hot water",
        "nan",
    ],
    "action": ["NOT CLOSED", "", "clo sed"],
    "demerits": [float("nan"), float("inf")],
    "cooler_temp": [float("-inf"), float("nan"), 0.0],
}


def write_edge_case_tables(source_dir, output_dir, seed=7):
    """Copy the tables in shuffled order, adding nulls, edge-case values and skewed duplicates."""
    rng = random.Random(seed)
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        key_column, *value_columns = table.column_names
        rows = list({row[key_column]: row for row in table.to_pylist()}.values())
        for row in rows:
            for column in value_columns:
                if column not in NON_NULLABLE_COLUMNS and rng.random() < 0.03:
                    row[column] = None
                elif column in EDGE_CASE_VALUES and rng.random() < 0.04:
                    row[column] = rng.choice(EDGE_CASE_VALUES[column])
        duplicates = rng.sample(rows, len(rows) // 10)
        if name.endswith("_rows"):
            duplicates += [rows[len(rows) // 2]] * (len(rows) // 2)
        if name != "refresh_rows":
            next_key = max(row[key_column] for row in rows) + 1
            duplicates = [
                {**row, key_column: next_key + 997 * n}
                for n, row in enumerate(duplicates)
            ]
        rows += duplicates
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), f"{output_dir}/{name}.parquet"
        )

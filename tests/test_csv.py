"""Test CSV file and document parsing against Python's csv module. Edge-case values are synthetic."""

import csv
import gzip
import io
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError

from kitchenscope.cli import main
from kitchenscope.operators.cleaning import blank_missing
from kitchenscope.operators.exports import (
    REQUIRED_COLUMNS,
    check_export_headers,
    clean_exports,
)
from kitchenscope.queries.feed import clean_export_files, export_schema_check
from kitchenscope.schemas import FINDING_COLUMNS
from kitchenscope.sources.csv_files import read_csv, parse_csv_documents, write_csv
from kitchenscope.sources.files import read_documents, create_small_dataframe
from kitchenscope.streaming.runtime import StreamJob, read_file_stream
from tests.helpers import (
    assert_same_rows,
    load_table,
    run_sql,
    spark_settings,
    collect_sorted_tuples,
)

CSV_FRAGMENTS = [*'",\\\r\n\t #\0aé', "\r\n", '""', "\U0001f35c", "\u2028"]
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

cells = st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=6).map("".join)
documents = st.tuples(
    st.permutations("abc"),
    st.lists(st.lists(cells, min_size=1, max_size=4), max_size=4),
    st.sampled_from(["\n", "\r\n"]),
)


@pytest.fixture(params=[True, False])
def multi_line(request, spark):
    """Run the test once reading whole files and once reading 2 KB splits."""
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 2048}):
        yield request.param


def test_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(1)

    def generate_cell():
        return "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(1, 6)))

    rows = [
        (generate_cell(), row_seq, generate_cell(), generate_cell())
        for row_seq in range(3000)
    ]
    df = create_small_dataframe(
        spark, rows, "a string, row_seq bigint, b string, c string"
    )
    write_csv(df, str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path)), df)


def test_splits_large_partition_into_multiple_files(spark, tmp_path):
    write_csv(spark.range(600_000, numPartitions=1).toDF("row_seq"), str(tmp_path))
    row_counts = [
        len(file.read_text().splitlines()) - 1 for file in tmp_path.glob("*.csv")
    ]
    assert sorted(row_counts) == [100_000, 250_000, 250_000]
    assert read_csv(spark, str(tmp_path)).distinct().count() == 600_000


def test_preserves_row_order_across_files_from_one_task(spark, tmp_path):
    df = spark.range(25, numPartitions=1).selectExpr("concat(id, '\\n', id) AS a")
    with spark_settings(spark, {"spark.sql.files.maxRecordsPerFile": 2}):
        write_csv(df, str(tmp_path))
    assert len(list(tmp_path.glob("*.csv"))) == 13
    actual = collect_sorted_tuples(read_csv(spark, str(tmp_path)))
    assert [text for _, text in actual] == [f"{i}\n{i}" for i in range(25)]


def test_null_markers_require_exact_match(spark, tmp_path):
    (tmp_path / "rows.csv").write_text('a,b\nN/A,N/a\n"", NA\nnull, \n007,"None"\n')
    df = blank_missing(read_csv(spark, str(tmp_path / "rows.csv")))
    assert collect_sorted_tuples(df) == [
        (0, None, "N/a"),
        (1, None, " NA"),
        (2, None, " "),
        (3, "007", None),
    ]


def test_reads_spreadsheet_export_with_bom_and_crlf(spark, tmp_path):
    text = f'{BYTE_ORDER_MARK}"camis",note\r\n1,"two\nlines"\r\n\r\n2\r\n'
    (tmp_path / "rows.csv").write_bytes(text.encode())
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["row_seq", "camis", "note"]
    assert [row[1:] for row in collect_sorted_tuples(df)] == [
        ("1", "two\nlines"),
        ("2", None),
    ]


def test_orders_rows_by_file_name_then_position(spark, tmp_path, multi_line):
    files = {"a b": range(10), "b%": range(10, 2900), "c": range(2900, 3000)}
    for name, numbers in files.items():
        (tmp_path / f"{name}.csv").write_text(
            "n\n" + "".join(f"{n}\n" for n in numbers)
        )
    rows = collect_sorted_tuples(read_csv(spark, str(tmp_path), multi_line=multi_line))
    assert [int(n) for _, n in rows] == list(range(3000))
    assert len({row_seq for row_seq, _ in rows}) == 3000


def test_rejects_files_with_mismatched_headers(spark, tmp_path, multi_line):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("y,x\n3,4\n")
    with pytest.raises(Py4JJavaError, match="not conform"):
        read_csv(spark, str(tmp_path), multi_line=multi_line).collect()


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\r"])
def test_preserves_cell_values_with_any_line_ending(spark, tmp_path, ending):
    lines = ["camis,dba", '1,5" pan', '2,"a\r\nb"', '3,"c\rd\ne"', '4,7" pan', ""]
    text = ending.join(lines)
    expected = [tuple(row) for row in csv.reader(io.StringIO(text, newline=""))][1:]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "rows.csv").write_bytes(text.encode())
    assert main(["clean", "--in", f"{tmp_path}/in", "--out", f"{tmp_path}/out"]) == 0
    assert (
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out"), "camis", "dba")
        == expected
    )

    (tmp_path / "rows.csv.gz").write_bytes(gzip.compress(text.encode()))
    assert (
        collect_sorted_tuples(
            read_csv(spark, f"{tmp_path}/rows.csv.gz"), "camis", "dba"
        )
        == expected
    )
    stream_df = read_file_stream(
        spark, f"{tmp_path}/in", "camis string, dba string", "csv"
    )
    StreamJob(f"{tmp_path}/job").append_to(stream_df, "rows").awaitTermination()
    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/job/rows")) == expected


@pytest.mark.parametrize("first", ["n", "row_seq"])
def test_reads_directory_with_different_line_endings_per_file(spark, tmp_path, first):
    endings = {"a b.csv": "\r\n", "b%.csv": "\n", "c.csv.gz": "\r", "d.csv": "\r\n"}
    notes = ["a\r\nb", "c\rd\ne"]
    for i, (name, ending) in enumerate(endings.items()):
        lines = [
            f"{first},note",
            *(f'{2 * i + n},"{note}"' for n, note in enumerate(notes)),
            "",
        ]
        content = ending.join(lines).encode()
        partition_dir = tmp_path / f"pull={i}"
        partition_dir.mkdir()
        (partition_dir / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    (partition_dir / "empty.csv").touch()
    rows = collect_sorted_tuples(read_csv(spark, str(tmp_path)))
    assert [(int(n), note, pull) for *_, n, note, pull in rows] == [
        (n, notes[n % 2], n // 2) for n in range(8)
    ]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(documents, min_size=25, max_size=25))
def test_parses_documents_into_original_records(spark, generated_docs):
    texts, expected = [], []
    for doc_id, (header, records, line_end) in enumerate(generated_docs):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end).writerows([header, *records])
        texts.append((doc_id, buffer.getvalue()))
        for position, record in enumerate(records):
            row = dict(zip(header, record, strict=False))
            expected.append(
                (doc_id, position, *[row.get(name) or None for name in "abz"])
            )
    records = parse_csv_documents(
        create_small_dataframe(spark, texts, "id int, text string"), "text", "abz"
    )
    assert collect_sorted_tuples(records.drop("header")) == expected


def parse_export(content):
    reader = csv.reader(io.StringIO(content.removeprefix(BYTE_ORDER_MARK), newline=""))
    header, *records = [row for row in reader if row] or [[]]
    return [name.strip() for name in header], records


def expected_exports(files):
    """Parse the export files and clean their records with the cleaning job's reference SQL."""
    source_columns = [
        name for name in FINDING_COLUMNS if name != "is_critical_description"
    ]
    raw_rows, overrides = [], []
    for file in files:
        header, records = parse_export(file["content"])
        for position, record in enumerate(records):
            row = dict(zip(header, record, strict=False))
            row["zipcode"] = row.get(
                "zipcode" if "zipcode" in header else "postal_code"
            )
            raw_rows.append({**row, "row_seq": len(raw_rows)})
            defaults = {
                name: ""
                for name in ("camis", "violation_description")
                if name not in header
            }
            overrides.append(
                {"file_id": file["file_id"], "row_no": position, **defaults}
            )
    schema = pa.schema(
        [("row_seq", pa.int64()), *[(name, pa.string()) for name in source_columns]]
    )
    tables = {"inspection_rows": pa.Table.from_pylist(raw_rows, schema)}
    return [
        {name: row[name] for name in FINDING_COLUMNS} | overrides[row["row_seq"]]
        for row in run_sql("clean_inspections", tables=tables)
    ]


def expected_header_check(file):
    header, records = parse_export(file["content"])
    missing_columns = [name for name in REQUIRED_COLUMNS if name not in header]

    def find_first_column(*candidates):
        return next((name for name in candidates if name in header), None)

    return {
        "file_id": file["file_id"],
        "record_count": len(records),
        "missing_columns": ",".join(missing_columns),
        "usable": not missing_columns,
        "zip_source": find_first_column("zipcode", "postal_code"),
        "count_source": find_first_column("violation_code", "violation_description"),
        "has_camis": "camis" in header,
        "has_coordinates": "latitude" in header and "longitude" in header,
    }


def test_sample_exports_match_reference(spark, medium_data):
    files = load_table(medium_data, "export_files")
    assert_same_rows(clean_export_files(spark, medium_data), expected_exports(files))
    assert_same_rows(
        export_schema_check(spark, medium_data), [*map(expected_header_check, files)]
    )


def test_edge_case_exports_match_reference(spark, tmp_path):
    contents = [
        "",
        BYTE_ORDER_MARK,
        "camis,score",
        f'{BYTE_ORDER_MARK}\r\n\n"camis", score\t\r\n\r\n1,2,surplus\r\n""\r\n \n3',
        "CAMIS,zipcode,postal_code\n1,,10001\n2,501,10002\n",
        'postal_code,violation_description\n501,"a\r\n\r\nRISK"\n502,5" pan\n503,lone\n',
        'violation_description\n"' + 'x""\n,' * 25_000 + 'sewage"\n',
    ]
    for file_id, content in enumerate(contents):
        (tmp_path / f"{file_id}.csv").write_bytes(content.encode())
    files = [
        {"file_id": file_id, "content": text} for file_id, text in enumerate(contents)
    ]
    df = read_documents(spark, str(tmp_path))
    assert_same_rows(clean_exports(df).drop("file_name"), expected_exports(files))
    assert_same_rows(check_export_headers(df), [*map(expected_header_check, files)])

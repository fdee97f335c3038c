"""Tests for raw CSV ingestion and dialect detection. All records are synthetic."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows, run_sql
from tests.rows import make_csv_lines, list_data_files, jan
from wardhouse.definitions import get_definition_sql
from wardhouse.errors import ValidationFailed
from wardhouse.hospital import ENCOUNTERS
from wardhouse.ingest.detected import load_detected
from wardhouse.ingest.dialects import (
    csv_auto_read,
    detect_dialects,
    read_detected,
    read_csv_records,
)
from wardhouse.ingest.lines import LINES_SCHEMA, read_text_lines
from wardhouse.ingest.typed import conform_patients, ingest_encounters
from wardhouse.plans.runs import load_table

# The same two records in four dialects; the first file also has a repeated header and a bad line.
DIALECTS = [
    [
        "name,born,seen",
        "O'Neil,1980-02-01,2022-03-13 02:30:00",
        "name,born,seen",
        '"Quill, Ada",1975-12-31,',
        '"unclosed,1975-12-31,',
    ],
    [
        '"NAME";"BORN";"SEEN"',
        '"O\'Neil";"01.02.1980";"2022-03-13T02:30:00Z"',
        '"Quill, Ada";"31.12.1975";""',
    ],
    [
        "Name|Born|Seen",
        "'O''Neil'|01/02/1980|13/03/2022 02:30:00",
        "'Quill, Ada'|31/12/1975|",
    ],
    ["O'Neil\t02/01/1980\t03/13/2022 02:30:00", "Quill, Ada\t12/31/1975\t"],
]


def create_lines_df(spark, *files: list[str]):
    rows = [
        line
        for file_id, records in enumerate(files)
        for line in make_csv_lines(file_id, *records)
    ]
    return spark.createDataFrame(rows, LINES_SCHEMA).withColumn(
        "source_table", F.lit("test")
    )


def read_first_generation(spark, table_dir):
    return spark.read.parquet(f"{table_dir}/generation=1")


def test_detects_dialect_per_file(spark):
    dialects_df = detect_dialects(
        create_lines_df(spark, *DIALECTS, ["only,a,header"], ['"broken'])
    )
    assert collect_sorted_rows(
        dialects_df.drop("source_table", "column_names", "column_formats")
    ) == [
        (0, ",", '"', "minimal", True, 3, "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", 3, 2),
        (1, ";", '"', "all", True, 3, "dd.MM.yyyy", "yyyy-MM-dd'T'HH:mm:ss'Z'", 2, 2),
        (2, "|", "'", "minimal", True, 3, "dd/MM/yyyy", "dd/MM/yyyy HH:mm:ss", 2, 2),
        (3, "\t", '"', "none", False, 3, "MM/dd/yyyy", "MM/dd/yyyy HH:mm:ss", 2, 2),
        (4, ",", '"', "none", True, 3, None, None, 0, 0),
        (5, ",", '"', "none", False, 0, None, None, 1, 0),
    ]


def test_format_detection_ignores_outlier_value(spark):
    records = [
        "id,seen",
        "a,2022-01-01 10:00:00",
        "b,2022-01-02",
        "c,2022-01-03 10:00:00",
    ]
    dialects_df = detect_dialects(create_lines_df(spark, records))
    assert collect_sorted_rows(dialects_df, "date_format", "timestamp_format") == [
        (None, "yyyy-MM-dd HH:mm:ss")
    ]


def test_different_dialects_parse_to_same_records(spark):
    records = (
        read_detected(create_lines_df(spark, *DIALECTS))
        .orderBy("file_id", "line_no")
        .collect()
    )
    values = [
        ("O'Neil", "1980-02-01", "2022-03-13 02:30:00"),
        ("Quill, Ada", "1975-12-31", None),
    ]
    named = [dict(zip(("name", "born", "seen"), row)) for row in values]
    positional = [
        dict(zip(("column_1", "column_2", "column_3"), row)) for row in values
    ]
    assert [record.fields for record in records] == [
        *named,
        None,
        *named,
        *named,
        *positional,
    ]


def test_csv_auto_read_matches_explicit_settings_on_sample_files(spark, samples):
    sample_dir = str(samples / "sf0.01")
    expected = run_sql(
        sample_dir, get_definition_sql("csv_standard_fields")
    ).to_pylist()
    fields = collect_sorted_rows(
        csv_auto_read(spark, sample_dir).filter("column_name IS NOT NULL")
    )
    assert set(fields) == {tuple(row.values()) for row in expected}


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(2000)]
    (tmp_path / "large.csv").write_text("\n".join(lines))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    lines_df = read_text_lines(session, str(tmp_path))
    assert collect_sorted_rows(lines_df, "line_no", "raw_text") == list(
        enumerate(lines, start=1)
    )


def test_invalid_encounters_are_quarantined_with_raw_text(spark, tmp_path):
    lines_df = create_lines_df(spark, ["id,payer_coverage", "a,1.5", "b,n/a", "c"])
    ingest_encounters(lines_df, str(tmp_path))
    assert collect_sorted_rows(
        read_first_generation(spark, tmp_path / "encounters"), "id", "payer_coverage"
    ) == [("a", 1.5)]
    quarantine_df = read_first_generation(spark, tmp_path / "quarantine")
    assert collect_sorted_rows(quarantine_df, "status", "raw_text") == [
        ("bad_value", "b,n/a"),
        ("malformed", "c"),
    ]


def test_valid_patients_are_written_unless_strict_validation_fails(spark, tmp_path):
    header = "id,first_name,last_name,birthdate,zip"
    lines_df = create_lines_df(spark, [header, "a,b,c,2022-01-01,02134", "d,e,,soon,1"])
    with pytest.raises(ValidationFailed, match="1 bad_date, 1 missing"):
        conform_patients(lines_df, str(tmp_path), strict=True)
    assert list(tmp_path.iterdir()) == []

    conform_patients(lines_df, str(tmp_path))
    patients_df = read_first_generation(spark, tmp_path / "patients")
    assert collect_sorted_rows(patients_df, "id", "birthdate", "zip") == [
        ("a", jan(1), "02134")
    ]


def test_detects_format_per_column_and_renames_duplicate_columns(spark):
    lines = [
        "born,seen,code,Code",
        "30/12/2020,12/30/2020,a,b",
        "03/04/2021,03/04/2021,c,d",
    ]
    records = read_detected(create_lines_df(spark, lines)).orderBy("line_no").collect()
    assert [record.fields for record in records] == [
        {"born": "2020-12-30", "seen": "2020-12-30", "code": "a", "code_4": "b"},
        {"born": "2021-04-03", "seen": "2021-03-04", "code": "c", "code_4": "d"},
    ]


def test_partner_sample_files_split_into_original_records(spark, samples, tmp_path):
    expected = {}
    for table in ("partner_encounter_lines", "partner_patient_lines"):
        lines = pq.read_table(samples / "sf0.1" / f"{table}.parquet").sort_by("line_no")
        for line in lines.to_pylist():
            expected.setdefault(f"{table}{line['file_id']}", []).append(
                line["raw_text"]
            )
    for file_name, records in expected.items():
        (tmp_path / file_name).write_bytes(
            "".join(f"{record}\r\n" for record in records).encode()
        )
        # A final record truncated inside a quoted field is read as separate lines.
        if records[-1].endswith(('"cut of', "'cut of")):
            records[-1:] = records[-1].splitlines()
    actual = {}
    for row in read_csv_records(spark, [str(tmp_path)]).orderBy("line_no").collect():
        actual.setdefault(row.source_table.rpartition("/")[2], []).append(row.raw_text)
    assert actual == expected


def test_files_of_unknown_dialect_are_loaded_into_bronze(spark, tmp_path, warehouse):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "a.csv").write_bytes(
        b"Ward.No;ID;Start_ts;description;total_claim_cost;id\r\n"
        b"07;a;13/01/2022;' it''s;\r\nso ';1.50;ignored\r\n"
        b";b;02/01/2022;;;\r\n;c;02/01/2022;;88,10;\r\n;d;2022-01-02;;;\r\ntoo;few\r\n"
    )
    (input_dir / "b.csv").write_text("e|2022-01-02 10:00:00|2022-01-03 11:00:00|p\n")
    bronze_df = load_detected(warehouse, ENCOUNTERS, str(input_dir))
    assert collect_sorted_rows(
        bronze_df, "id", "load_date", "start_ts", "description", "extra_fields"
    ) == [
        ("a", jan(13), datetime(2022, 1, 13), " it's;\r\nso ", ["ward.no=07"]),
        ("b", jan(2), datetime(2022, 1, 2), None, []),
        ("e", jan(2), datetime(2022, 1, 2, 10), None, []),
        ("e", jan(3), datetime(2022, 1, 2, 10), None, []),
    ]
    load_table(warehouse, ENCOUNTERS.silver_table, jan(3))
    assert collect_sorted_rows(
        warehouse.silver(ENCOUNTERS), "encounter_id", "patient_id"
    ) == [("e", "p")]

    other_partition = (
        f"{warehouse.bronze_table(ENCOUNTERS).location.path}/load_date=2022-01-02"
    )
    files_before = list_data_files(other_partition)
    (input_dir / "b.csv").write_text("")
    assert load_detected(warehouse, ENCOUNTERS, str(input_dir), [jan(3)]).isEmpty()
    assert list_data_files(other_partition) == files_before
    assert collect_sorted_rows(
        warehouse.unreadable_table(ENCOUNTERS).read(), "raw_text", "reject_reason"
    ) == [
        (";c;02/01/2022;;88,10;", "bad_value"),
        (";d;2022-01-02;;;", "bad_value"),
        ("too;few", "malformed"),
    ]

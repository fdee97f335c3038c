"""Test CSV sources: lossless round trips, alternative header layouts and invalid files."""

import csv
import gzip
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.rows import create_raw_df, jan, make_payer
from wardhouse.errors import ValidationFailed
from wardhouse.hospital import (
    ENTITIES,
    PATIENTS,
    PAYERS,
    PROCEDURES,
    TEXT,
    build_schema,
)
from wardhouse.plans.runs import load_days
from wardhouse.sources import csv_records
from wardhouse.sources.csv_files import read_csv
from wardhouse.sources.raw import CsvSource, read_raw

PROCEDURE_HEADER = "START,STOP,PATIENT,ENCOUNTER,CODE,DESCRIPTION,BASE_COST,REASONCODE,REASONDESCRIPTION\n"


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_round_trip_preserves_edge_case_rows(spark, odd_tables, tmp_path, entity):
    df = read_raw(spark, odd_tables, entity)
    source = CsvSource(spark, str(tmp_path))
    source.write(entity, df)
    assert_same_rows(source.read(entity), df)


def test_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        '",',
        "\\",
        '\\"',
        "\r",
        "\n\n",
        "a\r\nb",
        "#a",
        "\\N",
        "\0",
    ]
    df = create_raw_df(
        spark, PAYERS, [make_payer(text, 1, address=text, phone=text) for text in texts]
    )
    source = CsvSource(spark, str(tmp_path))
    source.write(PAYERS, df)
    assert_same_rows(source.read(PAYERS), df)


def test_undated_file_with_alternative_headers_loads_as_daily_snapshot(
    spark, tmp_path, warehouse
):
    # Synthetic patient record in a spreadsheet-style export (UTF-8 BOM, CRLF line endings).
    (tmp_path / "patients.csv").write_text(
        "Id,BIRTHDATE,DEATHDATE,FIRST,LAST,MAIDEN,MARITAL,RACE,ETHNICITY,GENDER,BIRTHPLACE,"
        "ADDRESS,CITY,STATE,COUNTY,ZIP,Geo.Lat\r\n"
        'a-b-c,1980-05-06,,ada,QUILL,Reed,M,,,F,,"1 Elm St, Unit 2",Ashby,,,02134,42.3\r\n',
        encoding="utf-8-sig",
    )
    load_days(
        warehouse,
        CsvSource(spark, str(tmp_path)),
        [jan(1), jan(2)],
        [PATIENTS.silver_table],
    )
    columns = ["load_date", "patient_id", "patient_fullname", "birth_date", "zip"]
    assert collect_sorted_rows(warehouse.silver(PATIENTS), *columns) == [
        (day, "ab-c", "AdaQuill", date(1980, 5, 6), "02134") for day in (jan(1), jan(2))
    ]
    bronze_df = warehouse.bronze_table(PATIENTS).read(all_columns=True)
    assert (
        collect_sorted_rows(bronze_df, "MAIDEN", "`Geo.Lat`") == [("Reed", "42.3")] * 2
    )


@pytest.mark.parametrize("multi_line", [True, False])
def test_parses_iso_8601_timestamps(spark, tmp_path, multi_line):
    record = "2022-03-13T02:26:36Z,2022-03-13 03:00:00.5,p,e,007,,12.5,,\n"
    (tmp_path / "procedures.csv").write_text(PROCEDURE_HEADER + record)
    df = CsvSource(spark, str(tmp_path), multi_line=multi_line).read(PROCEDURES)
    timestamps = datetime(2022, 3, 13, 2, 26, 36), datetime(
        2022, 3, 13, 3, 0, 0, 500_000
    )
    assert collect_sorted_rows(
        df, "start_ts", "stop_ts", "code", "base_cost", "received_at"
    ) == [(*timestamps, "007", Decimal("12.5"), None)]


def test_infers_types_of_undeclared_columns(spark, tmp_path):
    (tmp_path / "places.csv").write_text(
        "zip,beds,latitude,opened\n02134,12,42.3,2022-01-01\n"
    )
    df = read_csv(spark, [str(tmp_path)], build_schema(zip=TEXT), infer_types=True)
    assert collect_sorted_rows(df) == [("02134", 12, 42.3, jan(1))]


def test_read_fails_on_type_mismatch(spark, tmp_path):
    (tmp_path / "procedures.csv").write_text(PROCEDURE_HEADER + "soon,,p,e,1,,12.5,,\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        CsvSource(spark, str(tmp_path)).read(PROCEDURES).collect()


def test_validation_error_names_missing_column(spark, tmp_path):
    (tmp_path / "payers.csv").write_text("Id,NAME,ADDRESS,CITY\n")
    with pytest.raises(ValidationFailed, match="lacks zip"):
        CsvSource(spark, str(tmp_path)).read(PAYERS, [jan(1)])


def test_aligns_columns_by_name_across_different_headers(spark, tmp_path):
    export_dir = tmp_path / "payers" / "export_date=2022-01-01"
    export_dir.mkdir(parents=True)
    (export_dir / "a.csv").write_text("id,name,address,city,zip\n1,a,b,c,d\n")
    (export_dir / "b [2].csv").write_text(
        "name,id,address,city,zip,note,Note\ne,2,f,g,h,i,j\n"
    )
    (export_dir / "c.csv.gz").write_bytes(
        gzip.compress(b"zip,city,address,name,id\nn,m,l,k,3\n")
    )
    (export_dir / "empty.csv").touch()
    for multi_line in (True, False):
        df = CsvSource(spark, str(tmp_path), multi_line=multi_line).read(PAYERS)
        assert collect_sorted_rows(df, "id", "payer_name", "zip", "note", "Note_7") == [
            ("1", "a", "d", None, None),
            ("2", "e", "h", "i", "j"),
            ("3", "k", "n", None, None),
        ]


@pytest.mark.parametrize("whole_file_bytes", [10**6, 0], ids=["small", "large"])
def test_preserves_line_endings_in_quoted_fields(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", whole_file_bytes)
    content = b'a,b\r\n"x\r\ny","z\r"\r\n\r\n"\n\n",""\r\n"say ""hi""\r\n",\r\nlast,one'
    (tmp_path / "notes.csv").write_bytes(content)
    assert collect_sorted_rows(
        read_csv(spark, [str(tmp_path)], build_schema(a=TEXT, b=TEXT))
    ) == [
        ("\n\n", ""),
        ("last", "one"),
        ('say "hi"\r\n', None),
        ("x\r\ny", "z\r"),
    ]


def test_splits_large_multiline_file_across_partitions(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    fragments = ["\n", "\r\n", '"', ",", "a,b", "é"]
    rows = [
        (str(n), "x" + "".join(rng.choices(fragments, k=n % 9))) for n in range(3000)
    ]
    rows[1500] = ("longer than several blocks", "line\n" * 3000)
    with open(tmp_path / "notes.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("a", "b"), *rows])
    monkeypatch.setattr(csv_records, "WHOLE_FILE_BYTES", 4000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    df = read_csv(session, [str(tmp_path)], build_schema(a=TEXT, b=TEXT))
    actual = collect_sorted_rows(df.selectExpr("*", "spark_partition_id()"))
    assert [row[:2] for row in actual] == sorted(rows)
    assert len({row[2] for row in actual}) > 10


@pytest.mark.parametrize(("files", "is_shuffled"), [(1, True), (4, False)])
def test_repartitions_only_when_most_cores_would_be_idle(
    spark, tmp_path, monkeypatch, files, is_shuffled
):
    values = list(map(str, range(500)))
    for i in range(files):
        (tmp_path / f"{i}.csv").write_text("\n".join(["a", *values]))
    monkeypatch.setattr(csv_records, "LEAST_TASK_BYTES", 100)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    df = read_csv(spark, [str(tmp_path)], build_schema(a=TEXT))
    assert collect_sorted_rows(df) == [(value,) for value in sorted(values * files)]
    assert ("Exchange" in get_physical_plan(df)) == is_shuffled


def test_daily_load_skips_unchanged_files_without_rows_for_load_date(
    spark, tmp_path, warehouse, monkeypatch
):
    def write_source_file(name: str, *days: int) -> None:
        records = (f"{jan(day)} 10:00:00,,p,e,{name},,1,,\n" for day in days)
        (tmp_path / "procedures" / name).write_text(PROCEDURE_HEADER + "".join(records))

    def run_daily_load(day: int) -> tuple[set[str], list[tuple]]:
        opened_files.clear()
        load_days(
            warehouse,
            CsvSource(spark, str(tmp_path)),
            [jan(day)],
            [PROCEDURES.bronze_table],
        )
        return opened_files, collect_sorted_rows(
            warehouse.bronze(PROCEDURES, [jan(day)]), "code"
        )

    def spy_read_files(source, entity, paths, *args):
        opened_files.update(Path(path).name for path in paths)
        return original_read_files(source, entity, paths, *args)

    opened_files = set()
    original_read_files = CsvSource.read_files
    monkeypatch.setattr(CsvSource, "read_files", spy_read_files)
    (tmp_path / "procedures").mkdir()
    write_source_file("a", 1, 3)
    write_source_file("b", 2)
    write_source_file("c")
    assert run_daily_load(1) == ({"a", "b", "c"}, [("a",)])
    assert run_daily_load(2) == ({"b"}, [("b",)])
    write_source_file("b", 2, 3)
    assert run_daily_load(3) == ({"a", "b"}, [("a",), ("b",)])
    assert run_daily_load(4) == (set(), [])

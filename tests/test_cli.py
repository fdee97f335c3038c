"""End-to-end CLI tests, from loading raw tables to generating a report."""

from tests.comparing import collect_sorted_rows
from tests.rows import write_tables
from tests.small_clinic import CLINIC_TABLES, assert_same_gold
from wardhouse.cli import main


def test_load_check_and_report(spark, tmp_path, warehouse, loaded_clinic, capsys):
    warehouse_path = warehouse.location.path
    output_path = str(tmp_path / "summary")
    source_args = [
        "--source",
        write_tables(tmp_path / "raw", **CLINIC_TABLES),
        "--format",
        "parquet",
    ]
    assert (
        main(["backfill", warehouse_path, "2022-01-01", "2022-01-02", *source_args])
        == 0
    )
    assert main(["run", warehouse_path, "2022-01-03 01:00:00", *source_args]) == 0
    assert_same_gold(warehouse, loaded_clinic)

    assert main(["check", warehouse_path]) == 0
    assert main(["status", warehouse_path, "2022-01-03", "2022-01-03"]) == 0
    assert (
        "|gold_daily_encounter|2022-01-03|1        |900.00" in capsys.readouterr().out
    )

    assert (
        main(["report", warehouse_path, "patient_summary", "--output", output_path])
        == 0
    )
    summary_df = spark.read.parquet(output_path)
    assert collect_sorted_rows(summary_df, "patient_id", "encounter_count") == [
        ("p1", 3),
        ("p2", 0),
    ]


def test_load_table_rejects_already_loaded_date(clinic, capsys):
    assert (
        main(["load-table", clinic.location.path, "gold_fact_encounter", "2022-01-01"])
        == 1
    )
    assert "gold_fact_encounter already holds 2022-01-01" in capsys.readouterr().err


def test_run_requires_source(warehouse, capsys):
    assert main(["run", warehouse.location.path, "2022-01-01"]) == 1
    assert "run needs --source" in capsys.readouterr().err


def test_check_fails_for_missing_warehouse(tmp_path, capsys):
    assert main(["check", str(tmp_path / "nowhere")]) == 1
    assert "there is no warehouse" in capsys.readouterr().err


def test_gold_tables_can_be_queried_with_sql(loaded_clinic, capsys):
    query = """
        SELECT city, sum(claim_amount)
        FROM gold_fact_encounter JOIN gold_dim_patient USING (dim_patient_key)
        GROUP BY ALL
    """
    assert main(["sql", loaded_clinic.location.path, query]) == 0
    assert "|Brook|900.00|" in capsys.readouterr().out.replace(" ", "")


def test_csv_auto_detects_semicolon_delimiter_and_day_first_dates(
    tmp_path, warehouse, capsys
):
    # Synthetic patient record.
    content = "Id;First;Last;Birthdate;Ward\np;ada;quill;30/04/1980;7\n"
    (tmp_path / "patients.csv").write_text(content)
    source_args = ["--source", str(tmp_path), "--format", "csv-auto"]
    warehouse_path = warehouse.location.path
    assert (
        main(
            [
                "load-table",
                warehouse_path,
                "bronze_patients",
                "2022-01-01",
                *source_args,
            ]
        )
        == 0
    )
    query = "SELECT first_name, birthdate, extra_fields FROM bronze_patients"
    assert main(["sql", warehouse_path, query]) == 0
    assert "|ada|1980-04-30|[ward=7]|" in capsys.readouterr().out.replace(" ", "")

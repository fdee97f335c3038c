"""Factories for raw test rows. All patients, payers and encounters in the tests are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardhouse.hospital import ENTITIES, Entity
from wardhouse.ingest.lines import (
    ENCOUNTER_LINES,
    LINES_SCHEMA,
    PARTNER_ENCOUNTER_LINES,
    PARTNER_PATIENT_LINES,
    PATIENT_LINES,
)

SCHEMAS = {entity.name: entity.raw_schema for entity in ENTITIES}
SCHEMAS |= {ENCOUNTER_LINES: LINES_SCHEMA, PATIENT_LINES: LINES_SCHEMA}
SCHEMAS |= {PARTNER_ENCOUNTER_LINES: LINES_SCHEMA, PARTNER_PATIENT_LINES: LINES_SCHEMA}


def jan(day: int) -> date:
    return date(2022, 1, day)


def jan_timestamp(day: int, hour: int = 10, minute: int = 0) -> datetime:
    return datetime(2022, 1, day, hour, minute)


def make_patient(key: str | None, day: int, **overrides) -> dict:
    defaults = {"first_name": "ada", "last_name": "quill", "city": "Ashby"}
    return {"id": key, "export_date": jan(day), **defaults, **overrides}


def make_payer(key: str | None, day: int, **overrides) -> dict:
    return {"id": key, "export_date": jan(day), "payer_name": "Mutual", **overrides}


def make_encounter(
    key: str | None, day: int, claim: int | None = 100, **overrides
) -> dict:
    return {
        "id": key,
        "start_ts": jan_timestamp(day, 9),
        "stop_ts": jan_timestamp(day, 11),
        "patient": "p1",
        "organization": "north",
        "payer": "y1",
        "encounterclass": "ambulatory",
        "total_claim_cost": None if claim is None else Decimal(claim),
        "payer_coverage": Decimal(30),
        "received_at": jan_timestamp(day, 12),
        **overrides,
    }


def make_procedure(
    encounter_key: str | None, code: str | None, day: int, **overrides
) -> dict:
    return {
        "encounter": encounter_key,
        "code": code,
        "start_ts": jan_timestamp(day, 10),
        "stop_ts": jan_timestamp(day, 10, 30),
        "patient": "p1",
        "base_cost": Decimal(20),
        "received_at": jan_timestamp(day, 12),
        **overrides,
    }


def make_csv_lines(file_id: int, *records: str) -> list[dict]:
    numbered_records = enumerate(records, start=1)
    return [
        {"file_id": file_id, "line_no": line_no, "raw_text": text}
        for line_no, text in numbered_records
    ]


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def create_raw_df(spark: SparkSession, entity: Entity, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(entity.name, rows), entity.raw_schema)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all raw tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def list_data_files(folder: str) -> set[Path]:
    """Return all Parquet files under ``folder``. A rewritten file always has a new name."""
    return set(Path(folder).rglob("*.parquet"))

"""Load raw CSV records into typed Parquet tables and quarantine invalid records.

Each load overwrites two tables under its ``target``: the entity table and ``quarantine``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardhouse.functions.records import parse_amount, parse_date, parse_time
from wardhouse.hospital import DATE, ENCOUNTERS, MONEY, PATIENTS, TIMESTAMP, drop_fields
from wardhouse.ingest.lines import (
    ENCOUNTER_LINES,
    PATIENT_LINES,
    parse_named_records,
    read_lines,
)
from wardhouse.operators.constraints import require_no_violations_by_label
from wardhouse.operators.frames import union_by_name
from wardhouse.scratch import checkpoint, scratch_folder
from wardhouse.session import map_concurrently
from wardhouse.sources.tables import SnapshotTable

ENCOUNTER_SCHEMA = drop_fields(ENCOUNTERS.raw_schema, "received_at")
PATIENT_SCHEMA = drop_fields(PATIENTS.raw_schema, "export_date")
PATIENT_REQUIRED_COLUMNS = ("id", "first_name", "last_name")

_LINE_KEY = ("file_id", "line_no")
_PARSERS = {DATE: parse_date, TIMESTAMP: parse_time, MONEY: parse_amount}


def _get_parsed_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType in _PARSERS]


def _parse_typed_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines into ``schema``, keeping each parsed column's raw value as ``<name>_text``."""
    parsed_names = _get_parsed_columns(schema)
    raw_cols = {f"{name}_text": F.col(name) for name in parsed_names}
    parsed_cols = {name: _PARSERS[schema[name].dataType](name) for name in parsed_names}
    return parse_named_records(lines, schema.names).withColumns(raw_cols | parsed_cols)


def _is_invalid(name: str) -> str:
    return f"({name} IS NULL AND {name}_text IS NOT NULL)"


def _overwrite_tables(target: str, **tables: DataFrame) -> list[DataFrame]:
    """Overwrite the named tables under ``target`` and read each one back."""

    def overwrite_table(name: str) -> DataFrame:
        table = SnapshotTable(spark, f"{target}/{name}", tables[name].schema)
        table.replace(tables[name])
        return table.read()

    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(spark, overwrite_table, tables)


def ingest_encounters(lines: DataFrame, target: str) -> DataFrame:
    """Write valid encounter records and quarantine invalid ones with their raw text.

    Returns every record with its ``status``: ``ok`` (with the parsed values), ``malformed``, or
    ``bad_value`` if a timestamp or an amount is invalid.
    """
    has_bad_value = F.expr(
        " OR ".join(map(_is_invalid, _get_parsed_columns(ENCOUNTER_SCHEMA)))
    )
    status = (
        F.when(F.col("is_malformed"), "malformed")
        .when(has_bad_value, "bad_value")
        .otherwise("ok")
    )
    parsed = checkpoint(
        _parse_typed_records(lines, ENCOUNTER_SCHEMA)
        .withColumn("status", status)
        .withColumn("raw_text", F.expr("if(status = 'ok', NULL, raw_text)"))
        .select(*_LINE_KEY, "status", "raw_text", *ENCOUNTER_SCHEMA.names)
    )
    valid, quarantined = _overwrite_tables(
        target,
        encounters=parsed.filter("status = 'ok'").select(
            *_LINE_KEY, *ENCOUNTER_SCHEMA.names
        ),
        quarantine=parsed.filter("status != 'ok'").select(
            *_LINE_KEY, "status", "raw_text"
        ),
    )
    all_records = union_by_name([valid.withColumn("status", F.lit("ok")), quarantined])
    return all_records.select(*_LINE_KEY, "status", *ENCOUNTER_SCHEMA.names)


def conform_patients(
    lines: DataFrame, target: str, *, strict: bool = False
) -> DataFrame:
    """Write the patient records that conform to the dimension and return the violations.

    A violation's ``problem`` is ``malformed`` (for the whole record), ``missing`` or ``bad_date``.
    With ``strict``, any violation fails the load before anything is written.
    """

    def build_check(condition: str, column: str, problem: str, raw_value: str) -> str:
        fields_sql = f"'{column}' AS column_name, '{problem}' AS problem, {raw_value} AS raw_value"
        return f"if({condition}, struct({fields_sql}), NULL)"

    checks = [build_check("is_malformed", "*", "malformed", "raw_text")]
    for name in PATIENT_REQUIRED_COLUMNS:
        checks.append(
            build_check(f"NOT is_malformed AND {name} IS NULL", name, "missing", name)
        )
    for name in _get_parsed_columns(PATIENT_SCHEMA):
        checks.append(build_check(_is_invalid(name), name, "bad_date", f"{name}_text"))
    validated = checkpoint(
        _parse_typed_records(lines, PATIENT_SCHEMA)
        .withColumn("violations", F.expr(f"array_compact(array({', '.join(checks)}))"))
        .select(*_LINE_KEY, "violations", *PATIENT_SCHEMA.names)
    )
    violations = validated.select(*_LINE_KEY, F.inline("violations"))
    if strict:
        require_no_violations_by_label(
            violations.select("problem"), "the files do not fit the dimension"
        )
    patients = validated.filter("size(violations) = 0").drop("violations")
    return _overwrite_tables(target, quarantine=violations, patients=patients)[0]


def csv_encounter_ingest(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Parse encounter files with differing headers into typed rows, quarantining bad records."""
    lines = read_lines(spark, folder, ENCOUNTER_LINES)
    return ingest_encounters(lines, target or scratch_folder(spark, "ingest"))


def csv_patient_conform(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Validate patient files against the dimension's types and required columns; return violations."""
    lines = read_lines(spark, folder, PATIENT_LINES)
    return conform_patients(lines, target or scratch_folder(spark, "ingest"))

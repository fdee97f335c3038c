"""Infer each file's column names and types to catch schema drift early."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.records import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    matches_fully,
    parse_date,
    parse_time,
)
from wardhouse.ingest.lines import (
    ENCOUNTER_LINES,
    FILE_KEY,
    PATIENT_LINES,
    parse_headers,
    read_lines,
    parse_records,
)


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Return one row per field of each well-formed header, with its narrowest compatible type.

    Every value is checked, so one incompatible value rules a type out: a single zip code with a
    leading zero makes its column a string.
    """
    type_checks = {
        "bigint": matches_fully("value", INTEGER_PATTERN),
        "double": matches_fully("value", NUMBER_PATTERN),
        "date": parse_date("value").isNotNull(),
        "timestamp": parse_time("value").isNotNull(),
    }
    narrowest_type = F.coalesce(
        *(F.when(F.bool_and(check), dtype) for dtype, check in type_checks.items())
    )

    file_headers = parse_headers(lines)
    column_stats = (
        parse_records(lines, file_headers)
        .selectExpr(*FILE_KEY, "posexplode_outer(fields) AS (place, value)")
        .filter("value != ''")
        .groupBy(*FILE_KEY, "place")
        .agg(F.count("*").alias("values"), narrowest_type.alias("type"))
    )
    return (
        file_headers.selectExpr(*FILE_KEY, "posexplode(header) AS (place, column_name)")
        .join(column_stats, [*FILE_KEY, "place"], "left")
        .selectExpr(
            *FILE_KEY,
            "place + 1 AS field_no",
            "column_name",
            "coalesce(values, 0) AS value_count",
            "coalesce(type, 'string') AS inferred_type",
        )
    )


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column names and types of every raw encounter and patient file."""
    return infer_schemas(read_lines(spark, folder, ENCOUNTER_LINES, PATIENT_LINES))

"""Read tables of unparsed records and map their fields to each file's header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.records import split_record
from wardhouse.hospital import LONG, TEXT, build_schema
from wardhouse.operators.frames import union_by_name
from wardhouse.operators.ordered import build_ordered_groups
from wardhouse.scratch import scratch_table
from wardhouse.session import with_defaults

ENCOUNTER_LINES = "encounter_lines"
PATIENT_LINES = "patient_lines"
PARTNER_ENCOUNTER_LINES = "partner_encounter_lines"
PARTNER_PATIENT_LINES = "partner_patient_lines"

LINES_SCHEMA = build_schema(file_id=LONG, line_no=LONG, raw_text=TEXT)

# The columns that identify a file.
FILE_KEY = ["source_table", "file_id"]


def read_lines(spark: SparkSession, folder: str, *tables: str) -> DataFrame:
    """Union the named Parquet tables in ``folder``, tagging each record with its ``source_table``."""
    reader = with_defaults(spark).read.schema(LINES_SCHEMA)
    return union_by_name(
        reader.parquet(f"{folder}/{table}.parquet").withColumn(
            "source_table", F.lit(table)
        )
        for table in tables
    )


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files as numbered lines, with the file's URL as ``source_table``.

    Large files are split across tasks. ``line_end`` is either LF or CRLF.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS source_table",
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
        r"regexp_replace(value, '\\r\\z', '') AS raw_text",
        r"if(endswith(value, '\r'), '\r\n', '\n') AS line_end",
    )
    numbered = build_ordered_groups(
        lines, FILE_KEY, ["block", "position"]
    ).with_run_number("line_no", F.lit(True))
    return numbered.rows.select(*LINES_SCHEMA.names, "source_table", "line_end")


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return each file's ``first_line_no`` and ``first_line``."""
    return lines.groupBy(*FILE_KEY).agg(
        F.min("line_no").alias("first_line_no"),
        F.min_by("raw_text", "line_no").alias("first_line"),
    )


def parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line into a ``header`` array of names, or null if it is malformed.

    The result is materialised so that Spark knows when it is small enough to broadcast, which
    avoids shuffling the lines.
    """
    headers = get_first_lines(lines).withColumn("header", split_record("first_line"))
    return scratch_table(headers.drop("first_line"))


def parse_records(lines: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Split each line after the header into ``fields``, which is null if the line is malformed.

    A line is malformed if it or its header is invalid CSV, or if their field counts differ.
    """
    field_counts = file_headers.withColumn("width", F.array_size("header")).drop(
        "header"
    )
    return (
        lines.join(field_counts, FILE_KEY)
        .filter("line_no > first_line_no")
        .withColumn("fields", split_record("raw_text"))
        .withColumn("fields", F.expr("if(array_size(fields) = width, fields, NULL)"))
    )


def parse_named_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extract ``columns`` from each record as strings, and add an ``is_malformed`` flag.

    Header matching is case-insensitive and uses the first occurrence of a duplicate name. Empty
    and missing fields are null.
    """
    header_names = F.transform("header", lambda name: F.lower(name))
    indices = F.transform(
        F.lit(list(columns)), lambda name: F.array_position(header_names, name) - 1
    )
    records = parse_records(
        lines, parse_headers(lines).withColumn("places", indices.cast("array<int>"))
    )
    return records.selectExpr(
        *LINES_SCHEMA.names,
        "fields IS NULL AS is_malformed",
        *(
            f"nullif(get(fields, places[{index}]), '') AS {name}"
            for index, name in enumerate(columns)
        ),
    )

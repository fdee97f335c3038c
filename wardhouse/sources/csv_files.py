"""Lossless reading and writing of CSV files with headers."""

import csv
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardhouse.errors import ValidationFailed
from wardhouse.operators.frames import empty_frame, union_by_name
from wardhouse.session import map_concurrently
from wardhouse.sources.csv_records import read_data_records
from wardhouse.sources.filesystem import Location

# Escape embedded quotes by doubling them (RFC 4180), and preserve leading and trailing whitespace.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}
_WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_READ_TIMESTAMP_FORMAT = "yyyy-MM-dd[ ]['T']HH:mm:ss[.SSSSSS]['Z']"

# An unquoted empty field is always null. Setting nullValue to a sentinel that never occurs in the
# data stops Spark from also reading a quoted empty string as null.
_NULL_SENTINEL = "\0no value\0"
_READ_OPTIONS = {
    **_DIALECT,
    "timestampNTZFormat": _READ_TIMESTAMP_FORMAT,
    "nullValue": _NULL_SENTINEL,
    "mode": "FAILFAST",
}


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Append ``df`` as CSV files, writing nulls as empty fields and empty strings as ``""``."""
    writer = df.write.mode("append").options(
        **_DIALECT, timestampNTZFormat=_WRITE_TIMESTAMP_FORMAT
    )
    writer.partitionBy(*partition_by).csv(path, header=True, compression=compression)


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    *,
    aliases: Mapping[str, str] | None = None,
    optional: Collection[str] = (),
    infer_types: bool = False,
    multi_line: bool = True,
    file_column: str | None = None,
) -> DataFrame:
    """Read CSV files, matching ``schema`` to each file's header by case-insensitive column name.

    Columns not in the schema are kept as strings, unless ``infer_types`` infers their types in an
    extra pass. Duplicate column names are suffixed with their position. ``optional`` columns may be
    missing, and a value that cannot be parsed as its type fails the job. ``file_column`` adds the
    URL of each row's source file.

    Large files are split across tasks. If no field contains a line break, ``multi_line=False``
    skips the pass that detects record boundaries.
    """
    urls = (
        spark.read.text(list(paths), recursiveFileLookup=True).inputFiles()
        if paths
        else []
    )
    files = [Location.of_url(spark, url) for url in sorted(urls)]
    files_by_header = defaultdict(list)
    for file, header in zip(files, map_concurrently(spark, _read_header, files)):
        if header:
            files_by_header[header].append(file)

    types = {field.name: field.dataType for field in schema}
    canonical_names = {
        alias: name for alias, name in (aliases or {}).items() if name in types
    }
    canonical_names |= {name.lower(): name for name in types}

    def read_group(header: tuple[str, ...], group_files: list[Location]) -> DataFrame:
        names = _deduplicate_column_names(
            [canonical_names.get(col.lower(), col) for col in header]
        )
        if missing := [
            name for name in types if name not in names and name not in optional
        ]:
            raise ValidationFailed(
                f"the header in {group_files[0].path} lacks {', '.join(missing)}"
            )
        reader = spark.read.options(
            **_READ_OPTIONS, header=True, recursiveFileLookup=True
        )
        patterns = [file.pattern for file in group_files]
        fallback_types = [StringType()] * len(names)
        if infer_types:
            inferred_schema = reader.csv(
                patterns, inferSchema=True, multiLine=multi_line
            ).schema
            fallback_types = [field.dataType for field in inferred_schema]
        read_schema = StructType(
            list(map(StructField, names, map(types.get, names, fallback_types)))
        )
        if multi_line:
            parsed_record = F.from_csv("record", read_schema.toDDL(), _READ_OPTIONS)
            df = read_data_records(spark, group_files).select(
                "file", parsed_record.alias("row")
            )
        else:
            df = reader.schema(read_schema).csv(patterns)
            df = df.selectExpr("_metadata.file_path AS file", "struct(*) AS row")
        metadata_cols = [F.col("file").alias(file_column)] if file_column else []
        # The generator stops downstream filters from re-parsing the record for each column used.
        return df.select(F.inline(F.array("row")), *metadata_cols)

    empty_df = empty_frame(spark, schema)
    if file_column:
        empty_df = empty_df.withColumn(file_column, F.lit(""))
    return union_by_name(
        [empty_df, *(read_group(*group) for group in files_by_header.items())]
    )


def _read_header(file: Location) -> tuple[str, ...]:
    with closing(file.lines()) as lines:
        records = csv.reader(line.removeprefix("\N{BYTE ORDER MARK}") for line in lines)
        return tuple(next(filter(None, records), ()))


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    lowercase_names = [name.lower() for name in names]
    return [
        (
            name
            if name and lowercase_names.index(name.lower()) == index
            else f"{name}_{index + 1}"
        )
        for index, name in enumerate(names)
    ]

"""Read CSV files without configuration by detecting each file's dialect.

Detection uses every record rather than a sample, so it tolerates a few malformed records.
"""

import re
from collections.abc import Sequence
from itertools import product, starmap

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardhouse.functions.records import matches_fully, split_raw_fields, split_record
from wardhouse.ingest.lines import (
    ENCOUNTER_LINES,
    FILE_KEY,
    PARTNER_ENCOUNTER_LINES,
    PARTNER_PATIENT_LINES,
    PATIENT_LINES,
    get_first_lines,
    read_text_lines,
    read_lines,
)
from wardhouse.operators.frames import union_by_name
from wardhouse.operators.joins import join_summary
from wardhouse.operators.ordered import build_ordered_groups, running_sum
from wardhouse.scratch import scratch_table
from wardhouse.sources.csv_records import has_odd_quotes

# Candidates in order of preference. An ambiguous date such as 01/02/2022 is resolved using the
# column's other dates, falling back to the file's other columns.
DELIMITERS = (",", ";", "\t", "|")
QUOTES = ('"', "'")
DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd/MM/yyyy",
    "MM/dd/yyyy",
    "dd.MM.yyyy",
    "dd-MM-yyyy",
)
TIMESTAMP_FORMATS = (
    *(f"{date_format} HH:mm:ss" for date_format in DATE_FORMATS),
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "yyyy-MM-dd HH:mm:ss.SSSSSS",
)

# Quotes spanning more lines than this are treated as unmatched, and each line is its own record.
MAX_RECORD_LINES = 10_000

_DELIMITER_QUOTE_PAIRS = tuple(product(DELIMITERS, QUOTES))
_IS_HEADER = "has_header AND raw_text = first_line"
_DATE_PREFIX_PATTERN = r"\A[0-9]{2,4}[-/.][0-9]{2}[-/.][0-9]{2}"
_NUMBER_OR_TIMESTAMP_PATTERN = r"-?[0-9][-0-9.,/: TZ]*"


def detect_dialects(lines: DataFrame) -> DataFrame:
    """Return one row per file with its detected dialect and record counts.

    ``quoting`` is ``all``, ``minimal`` or ``none``. ``column_formats`` holds each column's date or
    timestamp format, or null; ``date_format`` and ``timestamp_format`` are the file's most common.
    ``readable_count`` is how many of the ``record_count`` records have the detected
    ``field_count``. Both counts exclude header lines, including repeated ones.
    """
    settings = _detect_file_settings(lines)
    counts = (
        lines.join(settings, FILE_KEY)
        .groupBy(*FILE_KEY)
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.expr(_IS_HEADER)).alias("header_lines"),
        )
    )
    return settings.join(counts, FILE_KEY).selectExpr(
        *FILE_KEY,
        "delimiter",
        "quote_char",
        "quoting",
        "has_header",
        "field_count",
        "column_names",
        "column_formats",
        "date_format",
        "timestamp_format",
        "lines - header_lines AS record_count",
        "fitting_lines - header_lines AS readable_count",
    )


def split_detected(lines: DataFrame) -> DataFrame:
    """Split each data record into a ``texts`` array and attach its file's detected settings.

    Empty fields are null. ``texts`` is null if a record does not match the file's field count.
    """
    texts = F.transform("texts", lambda text: F.when(text != "", text))
    return (
        lines.join(_detect_file_settings(lines), FILE_KEY)
        .filter(f"NOT ({_IS_HEADER})")
        .withColumn("texts", _split("raw_text"))
        .withColumn(
            "texts", F.when(F.array_size("texts") == F.col("field_count"), texts)
        )
    )


def read_detected(lines: DataFrame) -> DataFrame:
    """Parse each record into a ``fields`` map using its file's detected dialect.

    Column names are lowercased, and duplicates get their position as a suffix. Dates and
    timestamps are normalised to ISO format and empty fields are null, so records compare equal
    across dialects. The map is null for a malformed record.
    """

    def normalise_value(text: Column, pattern: Column) -> Column:
        timestamp = parse_timestamp_ntz(text, pattern)
        iso_date = F.when(
            pattern.isin(*DATE_FORMATS), timestamp.cast("date").cast("string")
        )
        return F.coalesce(iso_date, timestamp.cast("string"), text)

    def deduplicate_name(name: Column, index: Column) -> Column:
        is_duplicate = F.array_position("names", name) <= index
        return F.concat_ws("_", name, F.when(is_duplicate, (index + 1).cast("string")))

    values = F.zip_with("texts", "column_formats", normalise_value)
    return (
        split_detected(lines)
        .withColumn("names", F.transform("column_names", lambda name: F.lower(name)))
        .withColumn(
            "fields", F.map_from_arrays(F.transform("names", deduplicate_name), values)
        )
        .select(*FILE_KEY, "line_no", "fields")
    )


def read_csv_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV files of any dialect as one row per record, numbered by its first line.

    Lines with an odd number of the file's quote character are paired up as the first and last
    lines of a multiline record. An unclosed quote does not start a multiline record.
    """
    lines = scratch_table(read_text_lines(spark, paths))
    quote_parity = has_odd_quotes(F.col("raw_text"), F.col("quote_char"))
    with_parity = lines.join(
        scratch_table(_detect_quote_chars(lines)), FILE_KEY
    ).withColumn("odd", quote_parity)
    with_running_count = (
        build_ordered_groups(with_parity, FILE_KEY, ["line_no"])
        .with_preceding(before=running_sum("odd"))
        .rows
    )
    span_id = F.expr("if(odd = 1 OR before % 2 = 1, before div 2, NULL)")
    with_spans = scratch_table(with_running_count.withColumn("span", span_id))

    span_key = [*FILE_KEY, "span"]
    span_lines = with_spans.filter("span IS NOT NULL")
    is_valid_span = (F.sum("odd") == 2) & (F.count("*") <= MAX_RECORD_LINES)
    span_lines = join_summary(
        span_lines,
        span_lines.groupBy(*span_key).agg(is_valid_span.alias("sound")),
        span_key,
    )
    concat_sql = (
        "listagg(if(odd = 1 AND before % 2 = 1, raw_text, raw_text || line_end))"
    )
    multiline_records = (
        span_lines.filter("sound")
        .groupBy(*span_key)
        .agg(
            F.min("line_no").alias("line_no"),
            F.expr(f"{concat_sql} WITHIN GROUP (ORDER BY line_no)").alias("raw_text"),
        )
    )
    records = union_by_name(
        [
            with_spans.filter("span IS NULL"),
            span_lines.filter("NOT sound"),
            multiline_records,
        ]
    )
    return scratch_table(records.select(*FILE_KEY, "line_no", "raw_text"))


def parse_timestamp_ntz(text: Column, pattern: Column) -> Column:
    """Parse ``text`` as a ``TIMESTAMP_NTZ`` using ``pattern``, returning null on failure.

    ``try_to_timestamp`` returns an instant, so the text is parsed as UTC and converted back.
    """
    instant = F.try_to_timestamp(
        F.concat(text, F.lit(" +00")), F.concat(pattern, F.lit(" X"))
    )
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def csv_dialect_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the delimiter, quoting, header and date formats of raw encounter and patient files."""
    return detect_dialects(read_lines(spark, folder, ENCOUNTER_LINES, PATIENT_LINES))


def partner_csv_dialects(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the dialect of every partner hospital file, for review before loading."""
    lines = read_lines(spark, folder, PARTNER_ENCOUNTER_LINES, PARTNER_PATIENT_LINES)
    return detect_dialects(lines)


def csv_auto_read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw files with dialect detection, returning one row per field.

    A malformed record yields a single row with a null ``column_name``.
    """
    records = read_detected(read_lines(spark, folder, ENCOUNTER_LINES, PATIENT_LINES))
    return records.selectExpr(
        *FILE_KEY, "line_no", "explode_outer(fields) AS (column_name, value)"
    )


def _detect_file_settings(lines: DataFrame) -> DataFrame:
    dialects = scratch_table(
        _detect_delimiters_and_quotes(lines).join(get_first_lines(lines), FILE_KEY)
    )
    settings = _with_header_flag(dialects).join(
        _detect_column_formats(lines, dialects), FILE_KEY, "left"
    )
    column_formats = F.expr(
        "transform(column_names, (name, place) -> try_element_at(formats, place))"
    )
    return scratch_table(
        settings.withColumn("column_formats", column_formats).drop("formats")
    )


def _detect_quote_chars(lines: DataFrame) -> DataFrame:
    """Detect each file's ``quote_char`` from physical lines, which may be partial records.

    A candidate scores for each field it encloses and each pair of lines that open and close a
    multiline field. It is penalised for each line it fails to parse, unless that line could be
    inside a quoted field.
    """

    def score_candidate(delimiter: str, quote: str) -> Column:
        def count_repaired_lines(prefix: str, suffix: str) -> Column:
            repaired_fields = split_raw_fields(
                F.concat(F.lit(prefix), "raw_text", F.lit(suffix)), delimiter, quote
            )
            return F.count_if(fields.isNull() & repaired_fields.isNotNull())

        fields = split_raw_fields("raw_text", delimiter, quote)
        quoted_count = F.array_size(
            F.filter(fields, lambda field: field.startswith(quote))
        )
        multiline_count = F.least(
            count_repaired_lines("", quote), count_repaired_lines(quote, "")
        )
        score = (
            F.sum(F.coalesce(quoted_count, F.lit(-1)))
            + count_repaired_lines(quote, quote)
            + 3 * multiline_count
        )
        preference = F.lit(-QUOTES.index(quote)).alias("preference")
        return F.struct(score.alias("score"), preference, F.lit(quote).alias("quote"))

    best = F.greatest(*starmap(score_candidate, _DELIMITER_QUOTE_PAIRS))
    return lines.groupBy(*FILE_KEY).agg(best["quote"].alias("quote_char"))


def _split(record_column: str) -> Column:
    """Split a record into fields using the delimiter and quote at its ``syntax`` index."""
    branches = (
        F.when(F.col("syntax") == index, split_record(record_column, delimiter, quote))
        for index, (delimiter, quote) in enumerate(_DELIMITER_QUOTE_PAIRS)
    )
    return F.coalesce(*branches)


def _detect_delimiters_and_quotes(lines: DataFrame) -> DataFrame:
    """Select the delimiter and quote that give each file the most consistent field count."""

    def parse_with_candidate(index: int, delimiter: str, quote: str) -> Column:
        return F.struct(
            F.lit(index).alias("syntax"),
            F.lit(delimiter).alias("delimiter"),
            F.lit(quote).alias("quote_char"),
            split_raw_fields("raw_text", delimiter, quote).alias("fields"),
        )

    parse_results = F.array(
        *(
            parse_with_candidate(index, *pair)
            for index, pair in enumerate(_DELIMITER_QUOTE_PAIRS)
        )
    )
    candidate_columns = ["syntax", "delimiter", "quote_char", "field_count"]
    quoting = "CASE WHEN quoted > 0 THEN if(quoted = filled, 'all', 'minimal') ELSE 'none' END"
    candidate_scores = (
        lines.select(*FILE_KEY, F.inline(parse_results))
        .withColumn("field_count", F.zeroifnull(F.array_size("fields")))
        .groupBy(*FILE_KEY, *candidate_columns)
        .agg(
            F.count("fields").alias("fitting_lines"),
            F.expr(
                "sum(array_size(filter(fields, f -> startswith(f, quote_char)))) AS quoted"
            ),
            F.expr("sum(array_size(array_remove(fields, ''))) AS filled"),
        )
        # Exclude unused non-default quotes, which would otherwise win by ignoring broken quoting.
        .filter((F.col("quote_char") == QUOTES[0]) | (F.col("quoted") > 0))
        .withColumn("quoting", F.expr(quoting))
        .withColumn(
            "support",
            F.expr("fitting_lines + least(zeroifnull(quoted), fitting_lines)"),
        )
    )
    best = F.max_by(
        F.struct(*candidate_columns, "quoting", "fitting_lines"),
        F.expr("struct(field_count > 1, support, quoted, field_count, -syntax)"),
    )
    return (
        candidate_scores.groupBy(*FILE_KEY)
        .agg(best.alias("best"))
        .select(*FILE_KEY, "best.*")
    )


def _with_header_flag(dialects: DataFrame) -> DataFrame:
    """Add ``has_header`` and ``column_names`` for each file.

    The first line is a header if it matches the file's field count and no field looks like a
    number or timestamp.
    """
    has_header = F.array_size("titles").eqNullSafe(F.col("field_count")) & F.forall(
        "titles", lambda name: ~matches_fully(name, _NUMBER_OR_TIMESTAMP_PATTERN)
    )
    default_names = "transform(array_repeat('column_', field_count), (name, at) -> name || (at + 1))"
    return (
        dialects.withColumn("titles", _split("first_line"))
        .withColumn("has_header", has_header)
        .withColumn("column_names", F.expr(f"if(has_header, titles, {default_names})"))
    )


def _detect_column_formats(lines: DataFrame, dialects: DataFrame) -> DataFrame:
    """Detect each file's date and timestamp ``formats`` by column index, plus the most common ones."""
    formats = (*DATE_FORMATS, *TIMESTAMP_FORMATS)

    def get_rank_if_parseable(rank: int, pattern: str) -> Column:
        regex = re.sub("[yMdHmsS]", "[0-9]", re.escape(pattern.replace("'", "")))
        parsed = F.when(
            matches_fully("value", regex),
            parse_timestamp_ntz(F.col("value"), F.lit(pattern)),
        )
        return F.when(parsed.isNotNull(), rank)

    def get_most_common_format(condition: str) -> Column:
        return F.expr(f"max_by(format, if({condition}, struct(in_file, -rank), NULL))")

    best = F.max_by(
        F.struct("rank", "in_file"), F.expr("struct(count, in_file, -rank)")
    )
    return (
        lines.join(dialects, FILE_KEY)
        .select(*FILE_KEY, F.posexplode(_split("raw_text")).alias("place", "value"))
        .filter(F.col("value").rlike(_DATE_PREFIX_PATTERN))
        .withColumn(
            "rank",
            F.explode(F.array(*starmap(get_rank_if_parseable, enumerate(formats)))),
        )
        .filter("rank IS NOT NULL")
        .groupBy(*FILE_KEY, "place", "rank")
        .count()
        .withColumn(
            "in_file", F.sum("count").over(Window.partitionBy(*FILE_KEY, "rank"))
        )
        .groupBy(*FILE_KEY, "place")
        .agg(best.alias("best"))
        .select(
            *FILE_KEY,
            "place",
            "best.*",
            F.get(F.lit(list(formats)), "best.rank").alias("format"),
        )
        .groupBy(*FILE_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("place", "format"))).alias(
                "formats"
            ),
            get_most_common_format(f"rank < {len(DATE_FORMATS)}").alias("date_format"),
            get_most_common_format(f"rank >= {len(DATE_FORMATS)}").alias(
                "timestamp_format"
            ),
        )
    )

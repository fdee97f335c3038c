"""Tests for column expressions, using edge cases and Python reference implementations."""

import csv
import hashlib
import io
import string
from datetime import date, datetime, timedelta
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column, SparkSession

from tests.comparing import collect_sorted_rows
from tests.rows import jan_timestamp, create_raw_df, jan, make_patient
from wardhouse.functions import hashing, money, records, temporal, text
from wardhouse.hospital import PATIENTS
from wardhouse.plans.bronze import explode_load_dates
from wardhouse.plans.silver import bronze_to_silver

TEXTS = st.lists(
    st.text("abZ09 _-'\",\t\n\x0b\\éÉø😀𝐀", max_size=12), min_size=50, max_size=80
)


def values(spark: SparkSession, expression: Column, schema: str, *rows) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_clean_text_removes_first_invalid_character_then_leading_spaces(spark):
    inputs = ["ab-cd-ef", "  x ", "José", "- x", "\tx", "   ", None]
    cleaned = values(spark, text.clean_text("t"), "t string", *inputs)
    assert cleaned == ["abcd-ef", "x ", "Jos", "x", "\tx", "", None]


def test_clean_text_can_remove_all_invalid_characters(spark):
    cleaned = text.clean_text("t", remove_all=True)
    assert values(spark, cleaned, "t string", "ab-cd-ef", "- - x") == ["abcdef", "x"]


@settings(max_examples=5, deadline=None, database=None)
@given(TEXTS)
def test_clean_text_matches_python_reference(spark, texts):
    allowed_chars = string.ascii_letters + string.digits + " \t\r\n\f,.'\";:!?()_&%$#@"

    def reference_clean(value: str) -> str:
        first_invalid = next(
            (character for character in value if character not in allowed_chars), ""
        )
        return value.replace(first_invalid, "", 1).lstrip(" ")

    assert values(spark, text.clean_text("t"), "t string", *texts) == list(
        map(reference_clean, texts)
    )


@settings(max_examples=5, deadline=None, database=None)
@given(TEXTS)
def test_capitalise_words_matches_python_reference(spark, texts):
    def reference_capitalise(value: str) -> str:
        lower = value.lower()
        return "".join(
            (
                char.upper()
                if "a" <= char <= "z" and not (prev.isalnum() or prev == "_")
                else char
            )
            for prev, char in zip(" " + lower, lower)
        )

    actual = values(spark, text.capitalise_words("t"), "t string", *texts)
    assert actual == list(map(reference_capitalise, texts))


def test_full_name_is_null_if_either_part_is_null(spark):
    names = [("mARY-jane", "o'neil"), ("ADA", ""), (None, "x"), ("x", None)]
    spaced = text.full_name("a", "b", " ")
    unspaced = text.full_name("a", "b")
    schema = "a string, b string"
    assert values(spark, spaced, schema, *names) == [
        "Mary-Jane O'Neil",
        "Ada ",
        None,
        None,
    ]
    assert values(spark, unspaced, schema, *names) == [
        "Mary-JaneO'Neil",
        "Ada",
        None,
        None,
    ]


def test_decode_requires_exact_code_match(spark):
    marital = text.decode("c", text.MARITAL_STATUS_LABELS)
    gender = text.decode("c", text.GENDER_LABELS)
    unknown = "(unknown)"
    assert values(spark, marital, "c string", "M", "S", "D") == [
        "MARRIED",
        "SINGLE",
        "DIVORCE",
    ]
    assert values(spark, marital, "c string", "m", "M ", None) == [unknown] * 3
    assert values(spark, gender, "c string", "F", "M", "U") == [
        "FEMALE",
        "MALE",
        unknown,
    ]


def test_exact_hashes_distinguish_rows_that_collide_in_row_hash(spark):
    rows = [("a", None), ("a", ""), (None, "a"), ("a::b", "c"), ("a", "b::c")]
    schema = "x string, y string"
    hash_inputs = ["a::", "a::", "::a", "a::b::c", "a::b::c"]
    expected = [
        hashlib.md5(hash_input.encode()).hexdigest() for hash_input in hash_inputs
    ]
    assert values(spark, hashing.row_hash("xy"), schema, *rows) == expected
    assert (
        len(set(map(bytes, values(spark, hashing.exact_digest("xy"), schema, *rows))))
        == 5
    )
    assert len(set(values(spark, hashing.fingerprint("xy"), schema, *rows))) == 5


def test_exact_digest_has_microsecond_precision(spark):
    timestamps = [jan_timestamp(1), jan_timestamp(1) + timedelta(microseconds=1)]
    digest_a, digest_b = values(
        spark, hashing.exact_digest("t"), "t timestamp_ntz", *timestamps
    )
    assert digest_a != digest_b


def test_patient_responsibility_is_exact_and_can_be_negative(spark):
    amounts = [
        (Decimal("200000.01"), Decimal(0)),
        (Decimal(10), Decimal(15)),
        (None, Decimal(1)),
    ]
    actual = values(
        spark,
        money.patient_responsibility("a", "b"),
        "a decimal(18,2), b decimal(18,2)",
        *amounts,
    )
    assert actual == [Decimal("200000.01"), Decimal(-5), None]


def evaluate_durations(spark: SparkSession, duration_fn, *durations: timedelta) -> list:
    # Start a few hours before daylight saving time begins in the test session's time zone.
    start = datetime(2022, 3, 12, 23)
    intervals = [(start, start + duration) for duration in durations]
    return values(
        spark, duration_fn("a", "b"), "a timestamp_ntz, b timestamp_ntz", *intervals
    )


def test_length_of_stay_counts_completed_days(spark):
    durations = [timedelta(hours=hours) for hours in (2, 24, 47.99, 48, -23, -25)]
    assert evaluate_durations(spark, temporal.full_days_between, *durations) == [
        0,
        1,
        1,
        2,
        0,
        -1,
    ]


def test_minutes_between_rounds_half_away_from_zero(spark):
    durations = [
        timedelta(seconds=seconds) for seconds in (89.999999, 90, 150, -90, 86_400)
    ]
    assert evaluate_durations(spark, temporal.minutes_between, *durations) == [
        1,
        2,
        3,
        -2,
        1440,
    ]


def test_age_increments_on_birthday(spark):
    leap_day = date(2000, 2, 29)
    cases = [
        (leap_day, date(2022, 2, 28)),
        (leap_day, date(2022, 3, 1)),
        (jan(2), jan(1)),
    ]
    assert values(spark, temporal.age_in_years("b", "d"), "b date, d date", *cases) == [
        21,
        22,
        -1,
    ]


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    timestamp = datetime(2022, 3, 13, 2, 30)
    schema = "t timestamp_ntz"
    assert values(spark, temporal.hour_start("t"), schema, timestamp) == [
        datetime(2022, 3, 13, 2)
    ]
    assert values(spark, temporal.format_day("t"), schema, timestamp) == ["2022-03-13"]


def test_arrival_at_or_after_nightly_load_is_late(spark):
    cases = [
        (jan_timestamp(1), jan_timestamp(2, 0, 59)),
        (jan_timestamp(1), jan_timestamp(2, 1)),
        (None, jan_timestamp(9)),
    ]
    is_late = temporal.is_late_arrival("s", "r")
    assert values(spark, is_late, "s timestamp_ntz, r timestamp_ntz", *cases) == [
        False,
        True,
        False,
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(TEXTS)
def test_split_record_round_trips_csv_writer_output(spark, texts):
    def to_csv_record(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    rows = [texts[start : start + 4] for start in range(len(texts))]
    assert (
        values(spark, records.split_record("r"), "r string", *map(to_csv_record, rows))
        == rows
    )


def test_split_record_returns_null_for_malformed_quoting(spark):
    # Deliberately malformed synthetic records.
    malformed = ['a,"b', 'a,b"c', '"a"b,c', ' "a",b', '"' + "x" * 200_000]
    assert (
        values(spark, records.split_record("r"), "r string", *malformed) == [None] * 5
    )


def test_bronze_to_silver_applies_remove_all_and_name_separator(spark):
    bronze_df = explode_load_dates(
        create_raw_df(spark, PATIENTS, [make_patient("a-b-c", 1)]), PATIENTS
    )
    silver_df = bronze_to_silver(
        bronze_df, PATIENTS, remove_all=True, name_separator=" "
    )
    assert collect_sorted_rows(silver_df, "patient_id", "patient_fullname") == [
        ("abc", "Ada Quill")
    ]

"""Constraints that Parquet cannot enforce, checked before rows are written."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.errors import ValidationFailed
from wardhouse.operators.joins import KeyFilter
from wardhouse.operators.screening import any_null


def primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that contain nulls or are duplicated, each with its row ``count``.

    For most valid keys, only the hash is shuffled. ``df`` is scanned twice.
    """
    key_hash = F.xxhash64(*key)
    is_candidate = ((F.count("*") > 1) | F.bool_or(any_null(key))).alias("_in_doubt")
    candidate_hashes = (
        df.groupBy(key_hash.alias("_hash")).agg(is_candidate).filter("_in_doubt")
    )
    df = KeyFilter.of(candidate_hashes, F.col("_hash")).passed(df, key_hash)
    return df.groupBy(*key).count().filter(any_null(key) | (F.col("count") > 1))


def enforce_primary_key(df: DataFrame, key: Sequence[str], message: str) -> DataFrame:
    """Add a lazy assertion that fails the write job if a key contains nulls or is duplicated.

    This needs no extra scan, and no shuffle if ``df`` was just grouped by ``key``.
    """
    is_invalid = any_null(key) | (
        F.row_number().over(Window.partitionBy(*key).orderBy(*key)) > 1
    )
    assertion = F.assert_true(~F.col("_broken"), message).isNull()
    return df.withColumn("_broken", is_invalid).filter(assertion).drop("_broken")


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``ValidationFailed`` if there are any violations.

    The error reports the count but no values, to keep patient data out of logs.
    """
    if count := violations.count():
        raise ValidationFailed(f"{message} ({count} found)")


def require_no_violations_by_label(violations: DataFrame, message: str) -> None:
    """Like ``require_no_violations``, but report a count per label.

    ``violations`` must have a single, low-cardinality label column.
    """
    if counts := sorted(violations.groupBy(*violations.columns).count().collect()):
        summary = ", ".join(f"{count} {label}" for label, count in counts)
        raise ValidationFailed(f"{message} ({summary})")

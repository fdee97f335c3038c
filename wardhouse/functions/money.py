"""Monetary expressions. Amounts are decimals, so totals are exact regardless of summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardhouse.functions import ColumnOrName, as_column

TOTAL_TYPE = "decimal(38,2)"


def patient_responsibility(claim: ColumnOrName, coverage: ColumnOrName) -> Column:
    """Return the claim amount minus payer coverage; negative if coverage exceeds the claim."""
    return as_column(claim) - as_column(coverage)


def total(amount: ColumnOrName) -> Column:
    """Sum a group's amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_amounts(*columns: str) -> list[Column]:
    """Apply ``total`` to each column, preserving the column names."""
    return [total(column).alias(column) for column in columns]


def amount_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total_or_zero(amount: ColumnOrName) -> Column:
    """Sum a group's amounts, returning 0 if there are no non-null values."""
    return amount_or_zero(F.sum(amount))

"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null returns an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in the text, as split by ``words``."""
    return F.size(words(text)).cast("bigint")


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression referenced in a lambda for every array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1), so task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that is exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))


def sorted_contains(sorted_array: Column, value: Column) -> Column:
    """Check whether an ascending array contains the value, using binary search."""

    def binary_search(target: Column) -> Column:
        def advance(index: Column, bit: Column) -> Column:
            next_index = index + F.call_function("shiftleft", F.lit(1), bit)
            return F.when(
                F.get(sorted_array, next_index) <= target, next_index
            ).otherwise(index)

        bits = F.sequence(
            F.log2(F.size(sorted_array) + 1).cast("int"), F.lit(0), F.lit(-1)
        )
        return F.get(sorted_array, F.aggregate(bits, F.lit(0), advance)).eqNullSafe(
            target
        )

    return evaluate_once(value, binary_search)

"""Row hashes for comparing or tracking rows without retaining all their columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter between column values in the input to the change detection hash.
HASH_SEPARATOR = "::"

_MICROSECOND_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.expr(f"coalesce(cast(`{column}` AS string), '')")


def row_hash(columns: Iterable[str]) -> Column:
    """Return an MD5 hash for change detection. Nulls and empty strings hash identically."""
    return F.md5(F.concat_ws(HASH_SEPARATOR, *map(text_or_empty, columns)))


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a fast 64-bit hash to distinguish rows that share a key.

    The collision probability per pair is about 1 in 10^19. Spark's hash skips nulls, so a null
    indicator for each column is hashed as well.
    """
    hash_args = ", ".join(f"`{column}` IS NULL, `{column}`" for column in columns)
    return F.expr(f"xxhash64({hash_args})")


def exact_digest(columns: Iterable[str]) -> Column:
    """Return a 32-byte SHA-256 digest of the columns for exact comparison.

    Distinguishes nulls from empty strings and preserves microsecond precision.
    """
    return F.unhex(
        F.sha2(F.to_json(F.struct(*columns), _MICROSECOND_FORMAT_OPTIONS), 256)
    )

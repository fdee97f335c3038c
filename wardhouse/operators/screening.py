"""Validate and deduplicate a batch, splitting it into accepted and rejected rows for a keyed table.

The rules apply in order: exact duplicates are collapsed; rows that fail a check are rejected; rows
that still share a key are all rejected as a conflict; and existing keys are rejected as already
loaded. Every step starts with a partial aggregate, so skewed keys are reduced before the shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.hashing import fingerprint
from wardhouse.operators.frames import cached, conform_to_schema, is_bulk
from wardhouse.operators.joins import KeyFilter, fits_broadcast_limit
from wardhouse.scratch import checkpoint

MISSING_VALUE = "missing_value"
CONFLICT = "conflict"
ALREADY_LOADED = "already_loaded"
REPEATED = "repeated"


@dataclass(frozen=True)
class ScreenedBatch:
    """A batch's distinct ``rows``, each with its number of ``copies`` and any ``reject_reason``."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The rows to store, one per key."""
        return self.rows.filter("reject_reason IS NULL").drop("reject_reason", "copies")

    @property
    def rejected(self) -> DataFrame:
        """The rows to quarantine."""
        return self.rows.filter("reject_reason IS NOT NULL")

    @property
    def faults(self) -> DataFrame:
        """The violations that fail a strict load: one ``fault`` per rejected or duplicated row."""
        violations = self.rows.filter("reject_reason IS NOT NULL OR copies > 1")
        return violations.select(
            F.coalesce("reject_reason", F.lit(REPEATED)).alias("fault")
        )


@dataclass(frozen=True)
class Screening:
    """A batch and its key uniqueness rules, as created by ``screen_rows``."""

    checked: DataFrame
    key: tuple[str, ...]
    day: str | None = None
    stored_keys: DataFrame | None = None

    def on_earliest(self, date_col: str) -> "Screening":
        """Detect conflicts per date, and accept each key only on its first conflict-free date."""
        return replace(self, day=date_col)

    def not_among(self, stored_keys: DataFrame) -> "Screening":
        """Also reject keys that already exist in the table. ``stored_keys`` has one row per key.

        If it includes the date column passed to ``on_earliest``, a key only counts as already
        loaded after that date.
        """
        return replace(self, stored_keys=stored_keys)

    def accepted(self) -> DataFrame:
        """Return only the accepted rows, computed lazily in a single pass.

        A key's rows are identical if their minimum and maximum fingerprints match, so columns that
        are unused downstream are never shuffled.
        """
        columns = [
            column for column in self.checked.columns if column != "reject_reason"
        ]
        agg_exprs = [
            F.expr(f"max({name}) AS {name}")
            for name in columns
            if name not in self._group
        ]
        df = self.checked.withColumn("_fingerprint", fingerprint(columns))
        verdicts = self._verdicts(
            df, "min(_fingerprint) != max(_fingerprint)", *agg_exprs
        )
        return verdicts.filter("_verdict IS NULL").selectExpr(*columns)

    @contextmanager
    def split(self) -> Iterator[ScreenedBatch]:
        """Classify every row in one scan of the batch, caching the data within a ``with`` block.

        A row with a unique key cannot be a duplicate or a conflict. For a large batch, only key
        hashes are therefore shuffled, and only rows with a repeated hash are compared in full.
        """
        with ExitStack() as stack:
            if not is_bulk(self.checked):
                yield ScreenedBatch(stack.enter_context(self._compared()))
                return
            df, stored_keys = (
                stack.enter_context(cached(self.checked)),
                self.stored_keys,
            )
            key_hash = F.xxhash64(*self.key)
            keys = df.select(*self.key)
            if stored_keys is not None:
                stored_keys = stack.enter_context(cached(stored_keys))
                keys = keys.union(conform_to_schema(stored_keys, keys.schema))
            duplicate_hashes = (
                keys.groupBy(key_hash.alias("_hash")).count().filter("count > 1")
            )
            bloom_filter = KeyFilter.of(duplicate_hashes, F.col("_hash"))
            bloom_filter = replace(bloom_filter, words=checkpoint(bloom_filter.words))
            if stored_keys is not None:
                stored_keys = bloom_filter.passed(
                    conform_to_schema(stored_keys, keys.schema, keep_others=True),
                    key_hash,
                )
            candidates = replace(
                self, checked=bloom_filter.passed(df, key_hash), stored_keys=stored_keys
            )
            unique_df = bloom_filter.stopped(df, key_hash).withColumn(
                "copies", F.lit(1)
            )
            yield ScreenedBatch(
                stack.enter_context(candidates._compared()).unionByName(unique_df)
            )

    @contextmanager
    def _compared(self) -> Iterator[DataFrame]:
        """Yield the rows of a ``ScreenedBatch`` by grouping the whole batch on all columns.

        Only keys are shuffled to find the rejected ones, which are usually few enough to join back
        to the rows with a broadcast.
        """
        with ExitStack() as stack:
            distinct_df = self.checked.groupBy(*self.checked.columns).agg(
                F.count("*").alias("copies")
            )
            distinct_df = stack.enter_context(cached(distinct_df))
            verdicts = self._verdicts(distinct_df, "count(*) > 1")
            rejected_keys = checkpoint(verdicts.filter("_verdict IS NOT NULL"))
            if fits_broadcast_limit(rejected_keys):
                joined_df = distinct_df.join(
                    F.broadcast(rejected_keys), self._group, "left"
                )
            else:
                joined_df = stack.enter_context(
                    cached(distinct_df.join(rejected_keys, self._group, "left"))
                )
            reason = F.coalesce("reject_reason", "_verdict")
            yield joined_df.withColumn("reject_reason", reason).drop("_verdict")

    @property
    def _group(self) -> list[str]:
        return [*self.key, self.day] if self.day else list(self.key)

    def _verdicts(
        self, df: DataFrame, conflict_sql: str, *agg_exprs: Column
    ) -> DataFrame:
        """Aggregate valid rows by key and date, with any rejection reason in ``_verdict``."""
        verdict = F.when(F.expr(conflict_sql), CONFLICT).alias("_verdict")
        verdicts = (
            df.filter("reject_reason IS NULL")
            .groupBy(*self._group)
            .agg(verdict, *agg_exprs)
        )
        is_loaded = F.lit(False)
        if self.stored_keys is not None:
            has_date_col = self.day in self.stored_keys.columns
            stored_marker = F.col(self.day) if has_date_col else F.lit(True)
            stored_keys = self.stored_keys.select(
                *self.key, stored_marker.alias("_stored")
            )
            verdicts = verdicts.join(stored_keys, list(self.key), "left")
            is_loaded = (
                F.col("_stored") < F.col(self.day) if has_date_col else F.col("_stored")
            )
        if self.day:
            conflict_free_date = F.expr(f"if(_verdict IS NULL, {self.day}, NULL)")
            is_loaded |= F.col(self.day) > F.min(conflict_free_date).over(
                Window.partitionBy(*self.key)
            )
        verdict = F.coalesce("_verdict", F.when(is_loaded, ALREADY_LOADED))
        return verdicts.withColumn("_verdict", verdict).drop("_stored")


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when any of ``columns`` is null."""
    return F.expr(" OR ".join(f"`{column}` IS NULL" for column in columns))


def screen_rows(
    df: DataFrame, key: Sequence[str], checks: Mapping[str, Column]
) -> Screening:
    """Apply row-level checks to ``df`` and return a ``Screening`` for a table keyed by ``key``.

    ``checks`` maps each rejection reason to its failure condition; the first match is reported.
    """
    reasons = [F.when(condition, reason) for reason, condition in checks.items()]
    reason = F.coalesce(*reasons, F.lit(None).cast("string"))
    return Screening(df.withColumn("reject_reason", reason), tuple(key))

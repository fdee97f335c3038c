"""Slowly changing dimensions (SCD Type 2): each change adds a version and closes the previous one.

A version is valid from ``start_date`` (inclusive) to ``end_date`` (exclusive). Input snapshots
hold at most one row per natural key and day (see ``screening``), so a window partitioned by
natural key never holds more rows than there are days.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardhouse.functions.hashing import exact_digest, row_hash
from wardhouse.operators.frames import union_by_name
from wardhouse.operators.joins import fits_broadcast_limit, bloom_filter_by_key
from wardhouse.operators.numbering import number_rows
from wardhouse.scratch import checkpoint


@dataclass(frozen=True, kw_only=True)
class VersioningSpec:
    """The key columns of a dimension and the attributes that are tracked for changes.

    Changes are detected by row hash. Set ``exact_changes`` to use a comparison that also
    distinguishes nulls from empty strings.
    """

    surrogate_key: str
    natural_key: str
    attributes: tuple[str, ...]
    exact_changes: bool = False

    @property
    def tracked(self) -> tuple[str, ...]:
        """The natural key and the attributes."""
        return (self.natural_key, *self.attributes)

    def signature(self) -> Column:
        """Return the hash of the tracked columns that is used for change detection."""
        return (
            exact_digest(self.tracked) if self.exact_changes else row_hash(self.tracked)
        )

    def timeline(self) -> WindowSpec:
        """Return a window over each entity's versions, oldest first."""
        return Window.partitionBy(self.natural_key).orderBy("start_date")


def active_versions(dimension: DataFrame) -> DataFrame:
    """Return each entity's current version."""
    return dimension.filter("is_active")


def high_water_mark() -> Column:
    """Return an aggregate expression for the latest start date of any active version."""
    return F.max(F.when(F.col("is_active"), F.col("start_date")))


def _with_end_date(versions: DataFrame, end_date: Column) -> DataFrame:
    return versions.withColumns({"end_date": end_date, "is_active": end_date.isNull()})


def chain_versions(versions: DataFrame, spec: VersioningSpec) -> DataFrame:
    """Set each version's end date to the next version's start date, leaving the last active."""
    return _with_end_date(versions, F.lead("start_date").over(spec.timeline()))


def versions_from_snapshot(
    snapshot: DataFrame, day: str, spec: VersioningSpec, dimension: DataFrame
) -> DataFrame:
    """Build new versions from the rows of a daily snapshot that match no active version."""
    signature = spec.signature().alias("_signature")
    current_df = active_versions(dimension).select(spec.natural_key, signature)
    incoming_df = snapshot.select(
        *spec.tracked, F.col(day).alias("start_date"), signature
    )
    changed_df = incoming_df.join(
        current_df, [spec.natural_key, "_signature"], "left_anti"
    )
    return _with_end_date(changed_df.drop("_signature"), F.lit(None).cast("date"))


def versions_from_history(
    snapshots: DataFrame,
    day: str,
    spec: VersioningSpec,
    dimension: DataFrame | None = None,
) -> DataFrame:
    """Build new versions from many daily snapshots in one pass, as if merged one at a time.

    ``dimension`` is the stored dimension before the first snapshot, if there is one.
    """
    states = snapshots.withColumn("start_date", F.col(day))
    return chain_versions(_changed_states(states, spec.tracked, spec, dimension), spec)


def prune_unchanged_snapshots(
    snapshots: DataFrame,
    day: str,
    spec: VersioningSpec,
    dimension: DataFrame | None = None,
) -> DataFrame:
    """Drop unchanged snapshot rows with a Bloom filter. False positives do not affect the history.

    Only IDs, dates and signatures are shuffled. ``snapshots`` is read twice.
    """
    states = snapshots.withColumn("start_date", F.col(day))
    changes = _changed_states(states, [spec.natural_key], spec, dimension)
    key = [spec.natural_key, day]
    changes = checkpoint(changes.toDF(*key))
    return bloom_filter_by_key(snapshots, changes, key, changes.count())


def _changed_states(
    states: DataFrame,
    columns: Sequence[str],
    spec: VersioningSpec,
    dimension: DataFrame | None,
) -> DataFrame:
    """Return ``columns`` and ``start_date`` for rows that differ from the entity's prior state."""
    binary_signature = (
        spec.signature() if spec.exact_changes else F.unhex(spec.signature())
    )
    signature = binary_signature.alias("_signature")
    states = states.select(*columns, "start_date", signature, F.lit(True).alias("_new"))
    if dimension is not None:
        current_df = active_versions(dimension).select(
            spec.natural_key, "start_date", signature
        )
        states = union_by_name([states, current_df])
    return (
        states.withColumn("_previous", F.lag("_signature").over(spec.timeline()))
        .filter("_new AND _signature IS DISTINCT FROM _previous")
        .drop("_signature", "_previous", "_new")
    )


def close_superseded(
    dimension: DataFrame, new_versions: DataFrame, spec: VersioningSpec
) -> DataFrame:
    """Close each superseded active version at the start date of its first successor.

    The size of ``new_versions`` is checked first. Few entities change on a typical day, so a
    broadcast join usually avoids shuffling the dimension.
    """
    start_dates = new_versions.select(spec.natural_key, "start_date")
    successors = start_dates.groupBy(spec.natural_key).agg(
        F.min("start_date").alias("_superseded")
    )
    if fits_broadcast_limit(start_dates):
        successors = F.broadcast(successors)
    versions = dimension.join(successors, spec.natural_key, "left")
    return _with_end_date(versions, F.coalesce("end_date", "_superseded")).selectExpr(
        *dimension.columns
    )


def with_keys(
    new_versions: DataFrame, spec: VersioningSpec, last_key: int
) -> DataFrame:
    """Assign surrogate keys after ``last_key``, ordered by start date and natural key.

    This ordering gives the same keys whether days are loaded one at a time or in a single batch.
    """
    return number_rows(
        new_versions, spec.surrogate_key, ["start_date", spec.natural_key], last_key
    )


def add_versions(
    dimension: DataFrame, new_versions: DataFrame, spec: VersioningSpec
) -> DataFrame:
    """Close superseded versions and append ``new_versions``, which must have surrogate keys."""
    return close_superseded(dimension, new_versions, spec).unionByName(new_versions)


def rewind_versions(dimension: DataFrame, day: date) -> DataFrame:
    """Roll back to before ``day``, dropping newer versions and reopening those they closed."""
    earlier_versions = dimension.filter(F.col("start_date") < day)
    return _with_end_date(
        earlier_versions, F.when(F.col("end_date") < day, F.col("end_date"))
    )


def look_up_version(
    df: DataFrame,
    day: str,
    dimension: DataFrame,
    spec: VersioningSpec,
    *columns: Column | str,
) -> DataFrame:
    """Add the dimension's surrogate key and ``columns`` with a point-in-time join on ``day``.

    Unmatched rows are kept with nulls. This is an equi-join on the natural key, so Spark
    broadcasts the dimension if it is small and splits skewed keys otherwise.
    """
    versions = dimension.select(
        spec.surrogate_key,
        *columns,
        F.col(spec.natural_key).alias("_entity"),
        F.col("start_date").alias("_from"),
        F.col("end_date").alias("_until"),
    )
    join_condition = F.expr(
        f"{spec.natural_key} = _entity AND _from <= {day} AND (_until IS NULL OR _until > {day})"
    )
    return df.join(versions, join_condition, "left").drop("_entity", "_from", "_until")


def with_current_attributes(
    dimension: DataFrame, spec: VersioningSpec, *attributes: str
) -> DataFrame:
    """Add ``current_<attribute>`` columns with the values from each entity's active version."""
    entity_window = Window.partitionBy(spec.natural_key)
    return dimension.withColumns(
        {
            f"current_{name}": F.max(F.expr(f"if(is_active, {name}, NULL)")).over(
                entity_window
            )
            for name in attributes
        }
    )


def find_timeline_violations(dimension: DataFrame, spec: VersioningSpec) -> DataFrame:
    """Return versions with an invalid or overlapping date range, or an incorrect active flag."""
    return (
        dimension.withColumn("_next", F.lead("start_date").over(spec.timeline()))
        .filter("""
            CASE WHEN _next IS NULL THEN is_active AND end_date IS NULL
                 ELSE NOT is_active AND start_date < end_date AND end_date <= _next
            END IS NOT TRUE
            """)
        .drop("_next")
    )


def backdate_first_versions(dimension: DataFrame, spec: VersioningSpec) -> DataFrame:
    """Backdate each entity's first version so that it is also valid for all earlier dates."""
    is_first = F.row_number().over(spec.timeline()) == 1
    start_date = F.when(is_first, F.expr(f"DATE '{date.min}'")).otherwise(
        F.col("start_date")
    )
    return dimension.withColumn("start_date", start_date)


def find_dangling_keys(
    df: DataFrame, day: str, dimension: DataFrame, spec: VersioningSpec
) -> DataFrame:
    """Return the surrogate key and date pairs in ``df`` that have no valid dimension version."""
    versions = dimension.selectExpr(
        f"{spec.surrogate_key} AS _key", "start_date AS _from", "end_date AS _until"
    )
    join_condition = F.expr(
        f"{spec.surrogate_key} = _key AND _from <= {day} AND (_until IS NULL OR _until > {day})"
    )
    return (
        df.select(spec.surrogate_key, day)
        .distinct()
        .join(versions, join_condition, "left_anti")
    )

"""Common interface for reports to read silver and gold, with or without a loaded warehouse."""

import threading
from collections import defaultdict
from collections.abc import Callable, Collection
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.hospital import Dimension, Entity, Fact
from wardhouse.operators.versioning import versions_from_history
from wardhouse.plans.dimensions import screen_snapshots
from wardhouse.plans.facts import due_events, screen_events
from wardhouse.plans.silver import raw_to_silver
from wardhouse.plans.warehouse import Warehouse
from wardhouse.scratch import scratch_table
from wardhouse.session import map_concurrently
from wardhouse.sources.raw import ParquetSource, Source


class Layers(Protocol):
    """Silver and gold tables for all days, implemented by ``Warehouse`` and ``DerivedLayers``."""

    def silver(self, entity: Entity) -> DataFrame:
        """Return an entity's cleaned rows."""

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's versions."""

    def facts(self, fact: Fact) -> DataFrame:
        """Return fact rows with the natural keys of their dimensions."""


class DerivedLayers:
    """Silver and gold layers computed on demand from ``source``, without persisting a warehouse.

    Facts include surrogate keys for the dimensions in ``with_keys``; these keys are unique but
    only valid within this instance. For other dimensions, facts only need each natural key's
    first start date, which is much cheaper to compute than the full history.
    """

    def __init__(
        self, spark: SparkSession, source: Source, with_keys: Collection[Dimension] = ()
    ):
        self.spark = spark
        self.source = source
        self.with_keys = with_keys
        self._written: dict[tuple, DataFrame] = {}
        self._writing: dict[Dimension, threading.Lock] = defaultdict(threading.Lock)

    def silver(self, entity: Entity) -> DataFrame:
        """Return an entity's cleaned rows."""
        return raw_to_silver(self.source.read(entity), entity)

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's versions."""
        return self._versions(dimension, versions_from_history)

    def facts(self, fact: Fact) -> DataFrame:
        """Return fact rows with the natural keys of their dimensions."""
        unkeyed_dims = [
            dimension
            for dimension in fact.dimensions
            if dimension not in self.with_keys
        ]

        def get_versions(dimension: Dimension) -> DataFrame:
            build_versions = (
                _first_version_per_entity
                if dimension in unkeyed_dims
                else versions_from_history
            )
            return self._versions(dimension, build_versions)

        versions = dict(
            zip(
                fact.dimensions,
                map_concurrently(self.spark, get_versions, fact.dimensions),
            )
        )
        accepted = screen_events(
            due_events(self.silver(fact.entity)), fact, versions
        ).accepted()
        placeholder_keys = (dimension.surrogate_key for dimension in unkeyed_dims)
        return accepted.withColumns(fact.measures()).drop(*placeholder_keys)

    def _versions(
        self, dimension: Dimension, build_versions: Callable[..., DataFrame]
    ) -> DataFrame:
        """Materialize versions on first use, so their keys are stable and their size is known."""
        with self._writing[dimension]:
            if (dimension, build_versions) not in self._written:
                versions = build_versions(
                    accepted_snapshots(self, dimension), "load_date", dimension
                )
                key = F.monotonically_increasing_id().alias(dimension.surrogate_key)
                self._written[dimension, build_versions] = scratch_table(
                    versions.select(key, "*")
                )
            return self._written[dimension, build_versions]


def _first_version_per_entity(
    snapshots: DataFrame, day: str, dimension: Dimension
) -> DataFrame:
    first_days = snapshots.groupBy(dimension.natural_key).agg(
        F.min(day).alias("start_date")
    )
    return first_days.selectExpr("*", "cast(NULL AS date) AS end_date")


def open_layers(
    spark: SparkSession, folder: str, with_keys: Collection[Dimension] = ()
) -> Layers:
    """Open the warehouse in ``folder``, falling back to layers derived from its raw Parquet tables.

    ``with_keys`` lists the dimensions that the caller will join to the facts.
    """
    warehouse = Warehouse(spark, folder)
    if warehouse.exists():
        return warehouse
    return DerivedLayers(spark, ParquetSource(spark, folder), with_keys)


def accepted_snapshots(layers: Layers, dimension: Dimension) -> DataFrame:
    """Return a dimension's valid silver rows, at most one per natural key and day."""
    return screen_snapshots(layers.silver(dimension.entity), dimension).accepted()

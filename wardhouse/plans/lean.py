"""A warehouse that avoids copying a source that already serves as an archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardhouse.days import Days, is_in_days
from wardhouse.hospital import ENTITIES, Entity
from wardhouse.plans.bronze import read_source_as_bronze
from wardhouse.plans.silver import bronze_to_silver
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sources.filesystem import Location
from wardhouse.sources.raw import Source


class LeanWarehouse(Warehouse):
    """Materializes gold, and silver if ``store_silver``; lower layers are views over ``source``.

    This suits columnar, append-only raw tables, as it avoids writing one or two extra copies of
    the data. Runs, reloads and repairs work as they do on a full warehouse, except that a run
    cannot detect an export that arrived after its day was finished; rewind the dimension to
    load it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: Source,
        *,
        store_silver: bool = False
    ):
        super().__init__(spark, folder)
        self.source = source
        self._views = {entity.bronze_table for entity in ENTITIES}
        if not store_silver:
            self._views |= {entity.silver_table for entity in ENTITIES}

    def stores(self, table: str) -> bool:
        """Return whether a load must materialize ``table``."""
        return table not in self._views

    def bronze(self, entity: Entity, days: Days | None = None) -> DataFrame:
        """Return the source rows for ``days``, excluding withdrawn exports and erased patients."""
        df = read_source_as_bronze(self, self.source, entity, days)
        withdrawn_days = [
            date.fromisoformat(name) for name in self._withdrawn(entity).names()
        ]
        return (
            df.filter(~is_in_days("load_date", withdrawn_days))
            if withdrawn_days
            else df
        )

    def silver(self, entity: Entity, days: Days | None = None) -> DataFrame:
        """Return an entity's cleaned rows."""
        if self.stores(entity.silver_table):
            return super().silver(entity, days)
        return bronze_to_silver(self.bronze(entity, days), entity)

    def drop_export(self, entity: Entity, day: date) -> None:
        """Exclude an export from future reads without modifying the source."""
        (self._withdrawn(entity) / day.isoformat()).create_marker()
        super().drop_export(entity, day)

    def _withdrawn(self, entity: Entity) -> Location:
        return self.location / "_withdrawn" / entity.name

"""Shared fixtures: the Spark session, sample tables and a small edge-case hospital dataset."""

import os
import shutil
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_hospital import write_edge_case_tables
from tests.small_clinic import DAYS, make_clinic_source
from wardhouse.plans.runs import STEPS, backfill, load_days
from wardhouse.plans.trials import source_days_for_tables, scratch_warehouse
from wardhouse.plans.warehouse import Warehouse
from wardhouse.session import build_session
from wardhouse.sources.raw import ParquetSource

# Tests run thousands of tiny jobs, which are too short to benefit from the optimising JIT compiler.
# Hadoop also spawns a process for every local file they write.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    " -Djdk.lang.Process.launchMechanism=VFORK"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            # Use a zone with daylight saving time to check that results are time-zone independent.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE coalescing so that small shuffles use all partitions, as large ones would."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` sample tables."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd_warehouse(spark: SparkSession, odd_tables: str) -> str:
    """Return the path of a warehouse loaded with all days of the edge-case tables."""
    target = scratch_warehouse(spark)
    source = ParquetSource(spark, odd_tables)
    load_days(target, source, source_days_for_tables(source, STEPS))
    return target.location.path


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def loaded_clinic(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Warehouse:
    """Backfill the small clinic warehouse in one job. Tests that modify it must use ``clinic``."""
    target = Warehouse(spark, str(tmp_path_factory.mktemp("clinic")))
    backfill(target, make_clinic_source(spark), DAYS[0], DAYS[-1])
    return target


@pytest.fixture
def clinic(spark: SparkSession, loaded_clinic: Warehouse, tmp_path: Path) -> Warehouse:
    return Warehouse(
        spark, shutil.copytree(loaded_clinic.location.path, tmp_path / "clinic")
    )

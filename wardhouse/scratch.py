"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from wardhouse.errors import WarehouseError
from wardhouse.session import is_local
from wardhouse.sources.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a local session without that setting gets a temporary folder, which lasts as long as the
    process. On a cluster a machine's own disk is no substitute, so the setting is required.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        checkpoint_dir = (
            spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not is_local(spark):
                raise WarehouseError(
                    f"set {SHARED_FOLDER_SETTING} to a folder all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="wardhouse-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
        return checkpoint_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique subdirectory of the shared directory, deleted when the application exits."""
    scratch_dir = Location(spark, shared_folder(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    scratch_dir.make_temporary_folder()
    return scratch_dir.path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that downstream steps can reuse it without recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    A checkpoint inherits the plan's size estimate, which every join inflates, whereas a written
    table has accurate size statistics. Use it in loops and where size should drive join strategy.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "table")
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

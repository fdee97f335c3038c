"""Distribute this package so that Python workers on any cluster can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from wardhouse.scratch import scratch_folder
from wardhouse.session import with_defaults
from wardhouse.sources.filesystem import Location

_package_distribution_lock = threading.Lock()
_prepared_application_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute the package to executors via the shared scratch folder, once per application."""
    sc = with_defaults(spark).sparkContext
    with _package_distribution_lock:
        if sc.applicationId not in _prepared_application_ids:
            archive = (
                Location(spark, scratch_folder(spark, "code")) / "wardhouse-code.zip"
            )
            archive.write_bytes(_build_package_zip())
            sc.addPyFile(archive.path)
            _prepared_application_ids.add(sc.applicationId)


def _build_package_zip() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    return buffer.getvalue()

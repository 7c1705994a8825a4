"""Distribute this library to executors for jobs that run its Python code in tasks."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from starmart.sources import storage
from starmart.sources.scratch import scratch_path

_shipped_applications: set[str] = set()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip a source checkout into shared scratch space and register it with `addPyFile`, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _shipping_lock:
        if sc.applicationId in _shipped_applications or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = storage.qualify_path(spark, f"{scratch_path(spark, 'library')}.zip")
        storage.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_applications.add(sc.applicationId)

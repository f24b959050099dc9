"""Executor setup for the few steps that run Python code in their tasks."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from kithlex.storage import files
from kithlex.storage.scratch import get_application_folder

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and ship it to executors, unless it was already shipped as an archive."""
    package_dir = Path(__file__).resolve().parent
    with _lock:
        app_id = spark.sparkContext.applicationId
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        zip_path = f"{get_application_folder(spark)}/{package_dir.name}-tasks.zip"
        files.write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
        _shipped_app_ids.add(app_id)

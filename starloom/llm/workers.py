"""Make this subpackage importable on Python workers that do not have it installed."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from starloom.filesystem import FileSystem
from starloom.scratch import get_application_folder

_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the library's source and distribute it to the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _lock:
        # A package imported from an archive has already been distributed to the executors.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for file in package_dir.rglob("*.py"):
                archive.writestr(
                    file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
                )
        path = f"{get_application_folder(spark)}/{package_dir.name}-source.zip"
        fs = FileSystem(spark, path)
        fs.create_file(path, buffer.getvalue())
        sc.addPyFile(fs.qualify(path))
        _shipped_app_ids.add(sc.applicationId)

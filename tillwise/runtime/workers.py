"""Make this package importable in the executors' Python workers."""

from __future__ import annotations

import functools
import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tillwise.runtime import storage
from tillwise.runtime.scratch import new_scratch_dir

_PACKAGE_DIR = Path(__file__).resolve().parents[1]


@functools.cache
def ship_package(spark: SparkSession) -> None:
    """Distribute the zipped package source to executors via shared storage, once per session."""
    if not _PACKAGE_DIR.is_dir():
        # The package was loaded from a --py-files archive, which Spark has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                file.relative_to(_PACKAGE_DIR.parent).as_posix(), file.read_bytes()
            )
    path = f"{new_scratch_dir(spark, 'package')}.zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(storage.qualify_path(spark, path))

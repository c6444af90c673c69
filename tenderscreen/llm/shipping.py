"""Distribute the package to executors and limit the Arrow batch size for their Python workers."""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable
from zipfile import ZipFile

from pyspark.sql import SparkSession

from tenderscreen.session import new_checkpoint_path
from tenderscreen.sources import storage

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"

_PACKAGE_NAME = __package__.partition(".")[0]


def prepare_python_tasks() -> None:
    """Set up the Python workers. Call before defining a task function that uses the library.

    Lowers the Arrow batch size unless the session already sets it. At Spark's default of 64 MB, the
    JVM and Python copies of a text batch would account for most of a task's off-heap memory.
    """
    spark = SparkSession.active()
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    _distribute_package(spark.sparkContext.applicationId)


@cache
def _distribute_package(application_id: str) -> None:
    archive = io.BytesIO()
    spark = SparkSession.active()
    with ZipFile(archive, "w") as zip_file:
        for name, source in _iter_source_files(
            resources.files(_PACKAGE_NAME), _PACKAGE_NAME
        ):
            zip_file.writestr(name, source)
    path = f"{new_checkpoint_path(spark, f'{_PACKAGE_NAME}-{application_id}')}.zip"
    storage.create(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(storage.to_qualified_uri(spark, path))


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()

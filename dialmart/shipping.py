"""Package distribution for jobs that run Python code on the executors."""

import io
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark.sql import SparkSession

from dialmart.scratch import new_scratch_dir

_ARCHIVE = "dialmart-source.zip"
_SHIPPING_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the zipped package source once per SparkContext so executors don't need it installed."""
    with _SHIPPING_LOCK:
        if any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path, source in _iter_source_files(files("dialmart"), "dialmart"):
                archive.writestr(path, source)
        archive_location = new_scratch_dir(spark, "source").qualified() / _ARCHIVE
        archive_location.create(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_location.path)


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()

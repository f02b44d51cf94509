"""Lossless CSV exports with a header row, readable by other tools."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialmart.files import Location

# Quoted values may contain newlines, so files aren't splittable. Small files keep reads parallel.
ROWS_PER_FILE = 1_000_000

# Spark's defaults trim values and escape quotes with a backslash, unlike RFC 4180.
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_RUN_ID_MARKER = "_RUN_ID"

# Matches the entries left by a completed or interrupted export, including checksum files.
_EXPORT_ENTRY = re.compile(
    rf"\.?(part-.*\.csv|_SUCCESS|{_RUN_ID_MARKER}|_temporary|__magic.*|\.draft-\w+)(\.crc)?"
)


def write_export(df: DataFrame, path: str) -> None:
    """Overwrite the export at ``path``, creating the directory if needed.

    Nulls and empty strings are both written as empty fields; all other values are preserved.
    """
    require_export_folder(Location(df.sparkSession, path))
    ntz_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    (
        df.withColumns({name: F.col(name).cast("string") for name in ntz_columns})
        .write.mode("overwrite")
        .options(emptyValue="", maxRecordsPerFile=ROWS_PER_FILE, **_DIALECT)
        .csv(path)
    )


def write_run_marker(spark: SparkSession, path: str, run_id: str) -> None:
    """Write the run ID marker that distinguishes a completed export from stale or abandoned ones."""
    (Location(spark, path) / _RUN_ID_MARKER).create(run_id)


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an export, failing on any header or value that doesn't match ``schema``."""
    options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        **_DIALECT,
    }
    return spark.read.schema(schema).options(**options).csv(path)


def read_export_run_id(spark: SparkSession, path: str) -> str | None:
    """Return the ID of the run that wrote the export, or None if there is no run marker."""
    marker = Location(spark, path) / _RUN_ID_MARKER
    return marker.read_text() if marker.is_file() else None


def require_export_folder(folder: Location) -> None:
    """Raise if the directory contains non-export files, so a mistyped path can't destroy data."""
    for name in folder.names():
        if not _EXPORT_ENTRY.fullmatch(name):
            raise FileExistsError(
                f"{folder.path} holds {name}, which is not part of an export"
            )

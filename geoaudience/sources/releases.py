"""Publishing new versions of live tables together, without touching what readers use.

A release is a numbered folder that holds the tables a job has changed.  It
counts from the moment its marker file exists, which is created last and in one
step, so readers see either all of its tables or none.  A job that stops midway
leaves a folder without a marker, which nobody reads.  A table's live version is
the one in the newest release that holds it.  Earlier releases stay as they
are, so a job may read the live tables while it writes their successors; only
one job at a time may publish under the same root.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from geoaudience.sources.files import list_folders, path_exists, touch
from geoaudience.sources.tables import table_path

_MARKER = "_PUBLISHED"
_NAME = re.compile(r"release-(\d+)$")


def _releases(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all releases, finished or not, newest first."""
    found = [_NAME.search(path) for path in list_folders(spark, root)]
    return sorted((int(m.group(1)) for m in found if m), reverse=True)


def _folder(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/release-{number:06d}"


def live_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The live version of table ``name``, or None if no release holds it."""
    for number in _releases(spark, root):
        folder = _folder(root, number)
        if path_exists(spark, f"{folder}/{_MARKER}") and path_exists(spark, table_path(folder, name)):
            return spark.read.parquet(table_path(folder, name))
    return None


def publish_release(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write ``tables`` as the next release and bring it into use; return them as stored."""
    folder = _folder(root, max(_releases(spark, root), default=0) + 1)
    for name, df in tables.items():
        df.write.parquet(table_path(folder, name))
    touch(spark, f"{folder}/{_MARKER}")
    return {name: spark.read.parquet(table_path(folder, name)) for name in tables}

"""A keyed table kept as a log of changes, read merged.

Each micro-batch writes the new versions of the keys it changed into a folder of its
own, ``changes/batch=<n>``, which a batch re-run after a failure overwrites.  Once the
changes hold as many rows as the last snapshot, the merged table is written as a new
one, ``snapshots/upto=<n>``.  Readers take the last complete snapshot and the changes
after it.  So a reader merges at most about twice the table, however many batches there
were, and each changed row is copied only a few times.  Superseded folders may be
removed by whoever runs the job; nothing reads them again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _complete(spark: SparkSession, folder: str) -> dict[int, str]:
    """The finished subfolders of ``folder`` by the number in their name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "*", "_SUCCESS"))
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    folders = [f.getPath().getParent() for f in found or ()]
    return {int(f.getName().split("=")[1]): f.toString() for f in folders}


class ChangeLog:
    """The log under ``path`` of a table keyed by ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str = "order_id", least_rows: int = 100_000, most_folders: int = 200):
        self.spark, self.path, self.key = spark, path, key
        self.least_rows, self.most_folders = least_rows, most_folders

    def _folders(self, upto: float = float("inf")) -> tuple[list[str], list[str]]:
        """The last snapshot before batch ``upto``, if any, and the changes since, ``upto``
        included."""
        snapshots = {n: p for n, p in _complete(self.spark, os.path.join(self.path, "snapshots")).items() if n < upto}
        last = max(snapshots, default=-1)
        changes = _complete(self.spark, os.path.join(self.path, "changes"))
        return [snapshots[last]] if snapshots else [], [p for n, p in sorted(changes.items()) if last < n <= upto]

    def _merged(self, snapshot: list[str], changes: list[str]) -> DataFrame:
        rows = self.spark.read.parquet(*snapshot, *changes)
        columns = [c for c in rows.columns if c != "_version"]
        latest = rows.groupBy(self.key).agg(F.max_by(F.struct(*columns), "_version").alias("row"))
        return latest.select("row.*")

    def write(self, changed: DataFrame, batch: int) -> None:
        """Take the new versions of changed keys.  Writing a batch again replaces it."""
        version = F.lit(batch).cast("long").alias("_version")
        changed.select("*", version).write.mode("overwrite").parquet(os.path.join(self.path, "changes", f"batch={batch}"))
        snapshot, changes = self._folders(batch)
        rows = self.spark.read.parquet(*changes).count()  # from file footers
        if len(changes) < self.most_folders and (rows < self.least_rows or snapshot and rows < self.spark.read.parquet(*snapshot).count()):
            return
        self._merged(snapshot, changes).select("*", version).write.mode("overwrite").parquet(
            os.path.join(self.path, "snapshots", f"upto={batch}"))

    def read(self) -> DataFrame:
        """The latest version of every key."""
        return self._merged(*self._folders())

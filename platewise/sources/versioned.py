"""A table kept current by batches that write only what changed, with every version readable.

Rows belong to an owner (such as a diner, or a diner's day). A batch writes, in a folder of its own, all
rows of the owners it touches; the newest rows of an owner count. A version is a
small list of folders, written as one file, which Spark's commit puts in place by a
single rename: a stop before it leaves the version before, and nothing is ever
overwritten. A batch's label is listed too, so a repeated batch changes nothing.

::

    <root>/rows/<batch folder>/...              owner's rows, with the version that wrote them
    <root>/versions/version=<n>/revision=<r>/   the folders to read and the labels applied
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class VersionedTable:
    """``owner`` names the column, or columns, whose rows are written together. One writer at a time.

    ``near`` names one of them of which a batch has few values, such as a date: only rows with these are searched for a batch's owners.
    """

    def __init__(self, spark: SparkSession, root: str, *owner: str, near: str | None = None):
        self.spark, self.root, self.owner, self.near = spark, root.rstrip("/"), list(owner), near
        self._schema = None  # of the rows, once known
        self._newest: tuple[int, int, list[str], list[str]] | None = None

    def _listed(self, version: int | None = None, revision: int | None = None) -> tuple[int, int, list[str], list[str]]:
        """(version, revision, folders, labels) of a version, by default the newest of either; version 0 is empty."""
        try:
            lists = self.spark.read.parquet(f"{self.root}/versions")
        except AnalysisException as err:
            if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return 0, 0, [], []
        chosen = lists if version is None else lists.where(F.col("version") == version)
        chosen = chosen if revision is None else chosen.where(F.col("revision") == revision)
        newest = chosen.agg(F.max(F.struct("version", "revision")).alias("v")).first()["v"]
        if newest is None:
            raise ValueError(f"no version {version}")
        rows = lists.where((F.col("version") == newest["version"]) & (F.col("revision") == newest["revision"])).collect()
        return newest["version"], newest["revision"], [r["folder"] for r in rows if r["folder"]], [r["label"] for r in rows if r["label"]]

    def _commit(self, version: int, revision: int, folders: list[str], labels: list[str]) -> None:
        rows = [(f, None) for f in folders] + [(None, label) for label in labels]
        listed = self.spark.createDataFrame(rows, "folder string, label string").coalesce(1)
        listed.write.parquet(f"{self.root}/versions/version={version}/revision={revision}")
        if self._newest is None or version >= self._newest[0]:
            self._newest = version, revision, folders, labels

    def _all_rows(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read if self._schema is None else self.spark.read.schema(self._schema)
        rows = reader.parquet(*[f"{self.root}/rows/{f}" for f in folders])
        self._schema = rows.schema
        return rows

    def _rows(self, folders: list[str], owners: DataFrame | None = None) -> DataFrame | None:
        """The newest rows of each owner (or of those in ``owners``), with the version that wrote them as ``written``."""
        if not folders:
            return None
        rows = self._all_rows(folders)
        if owners is not None:
            if self.near:
                rows = rows.where(F.col(self.near).isin([r[0] for r in owners.select(self.near).distinct().collect()]))
            rows = rows.join(owners.select(*self.owner).distinct(), self.owner, "left_semi")
        newest = rows.groupBy(*self.owner).agg(F.max("written").alias("written"))
        return rows.join(newest, [*self.owner, "written"], "left_semi")

    def current_version(self) -> int:
        return self._listed()[0]

    def read(self, version: int | None = None) -> DataFrame | None:
        """A version's rows, by default the newest's; None before the first batch."""
        rows = self._rows(self._listed(version)[2])
        return None if rows is None else rows.drop("written")

    def history(self) -> DataFrame | None:
        """Every row that any version holds, once: from version ``written`` on, until ``replaced`` (NULL while current)."""
        folders = self._listed(revision=0)[2]
        if not folders:
            return None
        rows = self._all_rows(folders)
        later = F.lead("written").over(Window.partitionBy(*self.owner).orderBy("written"))
        turns = rows.select(*self.owner, "written").distinct().withColumn("replaced", later)
        return rows.join(turns, [*self.owner, "written"])

    def update(self, label: str, owners: DataFrame, merge: Callable[[DataFrame | None], DataFrame]) -> int:
        """Replaces the rows of ``owners`` by ``merge(their rows so far)`` as a new version, unless ``label`` was applied before.

        Returns the version that holds the batch.
        """
        version, _, folders, labels = self._newest or self._listed()
        if label in labels:
            return version
        before = self._rows(folders, owners)
        before = None if before is None else before.drop("written")
        folder = f"{version + 1:06d}-{uuid.uuid4().hex[:8]}"
        merge(before).withColumn("written", F.lit(version + 1)).write.parquet(f"{self.root}/rows/{folder}")
        self._commit(version + 1, 0, [*folders, folder], [*labels, label])
        return version + 1

    def compact(self, version: int | None = None, files: int | None = None) -> None:
        """Writes a version's rows anew in few files. The version stays the same; the folders before stay for older ones."""
        version, revision, folders, labels = self._listed(version)
        rows = self._rows(folders)
        if rows is None:
            return
        folder = f"{version:06d}-compact-{uuid.uuid4().hex[:8]}"
        rows = rows.repartition(files, *self.owner) if files else rows.repartition(*self.owner)
        rows.write.parquet(f"{self.root}/rows/{folder}")
        self._commit(version, revision + 1, [folder], labels)

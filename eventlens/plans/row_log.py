"""Delivered rows kept by row: each is stored once, however its file was split and however often it came.

A log is a folder with one subfolder of rows per version and a list of what each version holds:

* ``rows/v=<n>`` — the rows of one batch that no version before has.
* ``files`` — a version and each delivery it has rows of. Writing these is what commits the version;
  a batch stopped before that is written again under the same number.
* ``withdrawn`` — deliveries taken back. Their rows stay on disk and are left out when reading.

A new batch is compared only with the versions that hold rows of its own deliveries, so a file that
comes whole costs no look at stored rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators.events import typed
from eventlens.operators.quantiles import null_safe_join
from eventlens.session import path_exists, stored_side


@dataclass
class RowLog:
    """Rows of ``schema`` under ``path``, told apart by ``key``: ``delivery_id``, the row's number, and others if any."""

    spark: SparkSession
    path: str
    schema: T.StructType
    key: Sequence[str]

    def _table(self, name: str, schema: str) -> DataFrame:
        path = f"{self.path}/{name}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def files(self) -> DataFrame:
        """``v`` and ``delivery_id`` of every committed version."""
        return self._table("files", "v bigint, delivery_id bigint")

    def withdrawn(self) -> DataFrame:
        """``delivery_id`` of the deliveries taken back."""
        return self._table("withdrawn", "delivery_id bigint").distinct()

    def version(self) -> int:
        """The last committed version; 0 before the first."""
        return self.files().agg(F.max("v")).first()[0] or 0

    def all_rows(self, after: int = 0, versions: Sequence[int] | None = None) -> DataFrame:
        """Committed rows, withdrawn ones included, of the versions ``after`` one or of those given."""
        last = self.version()
        wanted = [v for v in (range(after + 1, last + 1) if versions is None else versions) if v <= last]
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        # Only the folders asked for are listed and read.
        return typed(self.spark.read.schema(self.schema).parquet(*(f"{self.path}/rows/v={v}" for v in wanted)), self.schema)

    def rows(self, after: int = 0) -> DataFrame:
        """Committed rows of the versions ``after`` one, without those of withdrawn deliveries."""
        rows = self.all_rows(after)
        gone = self.withdrawn()
        return rows if gone.isEmpty() else rows.join(gone, "delivery_id", "left_anti")

    def _arrived(self, batch: DataFrame) -> DataFrame:
        """``delivery_id`` of the files in ``batch`` and whether one brings a row ``twice``.

        64 neighbouring row numbers share one group, in which each sets a bit of its own: with fewer bits than
        rows, a number came again. Rows of a file lie together, so few groups leave their task.
        """
        file, number, *others = self.key
        bit = F.coalesce(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(number, F.lit(64)).cast("int")), F.lit(1).cast("bigint"))
        groups = batch.groupBy(file, *others, F.shiftright(number, 6).alias("_group")).agg(
            (F.bit_count(F.bit_or(bit)) < F.count(F.lit(1))).alias("twice"))
        return groups.groupBy(file).agg(F.max("twice").alias("twice"))

    def add(self, batch: DataFrame) -> int:
        """Store the rows of ``batch`` that are not stored yet; returns the last version.

        A row that comes again changes nothing. Columns that ``batch`` lacks are null.
        """
        known = batch.select(*[f.name for f in self.schema.fields if f.name in batch.columns])
        filled = self.spark.createDataFrame([], self.schema).unionByName(known, allowMissingColumns=True)
        rows = typed(filled, self.schema)
        # Only the keys are compared to find the files that bring a row twice; the rows of all others stay where they are.
        arrived = stored_side(self._arrived(batch), "arrived-files")
        if not arrived.where("twice").isEmpty():
            marked = null_safe_join(rows, arrived, ["delivery_id"])
            rows = marked.where("NOT twice").unionByName(marked.where("twice").dropDuplicates(list(self.key))).drop("twice")
        before = [r.v for r in self.files().join(arrived, "delivery_id", "left_semi").select("v").distinct().collect()]
        if before:
            # Only stored rows of the files that came again are compared.
            stored = self.all_rows(versions=before).select(*self.key).join(arrived, "delivery_id", "left_semi")
            rows = rows.join(stored, list(self.key), "left_anti")
        version = self.version() + 1
        path = f"{self.path}/rows/v={version}"
        rows.write.mode("overwrite").parquet(path)
        held = self.spark.read.schema(self.schema).parquet(path).select("delivery_id").distinct() if before else arrived.select("delivery_id")
        if held.isEmpty():
            return version - 1
        # One file, which appears whole or not at all.
        held.select(F.lit(version).cast("bigint").alias("v"), "delivery_id").coalesce(1).write.mode("append").parquet(f"{self.path}/files")
        return version

    def withdraw(self, deliveries: DataFrame) -> None:
        """Leave out the rows of ``deliveries`` from now on; those that never came are ignored."""
        known = deliveries.select("delivery_id").join(self.files(), "delivery_id", "left_semi").join(self.withdrawn(), "delivery_id", "left_anti")
        known = stored_side(known.distinct(), "withdrawn-files")
        if not known.isEmpty():
            known.coalesce(1).write.mode("append").parquet(f"{self.path}/withdrawn")

"""A table with one row per key, kept up to date by merging batches.

Rows lie in partitions by a hash of their key. A merge adds the batch's rows to
the partitions that they belong to and leaves the others as they are; reading
picks each key's latest row. Once the rows added are as many as those there were
before, a merge replaces the partitions by their latest rows. So all merges
together write a small multiple of what the batches hold, however many there are.

New rows are written aside first and noted in the table's log, then put in
place. A run that stops in between is completed when the table is opened again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from torquelens.operators.versions import latest_per_key

PARTS = 32


class KeyedTable:
    """Rows of ``schema`` below ``root``, the one with the greatest ``version`` for each ``key``.

    ``applied`` tells which batches are in the table, by name, with the number
    of rows each had. ``parts`` is fixed when the table is created.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, version: str, parts: int = PARTS):
        self.spark, self.root, self.schema, self.key, self.version = spark, root.rstrip("/"), schema, key, version
        self._log = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/log")
        self._fs = self._log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.entry, state = self._read_log() or (0, {})
        self.applied, self.parts = state.get("applied", {}), state.get("parts", parts)
        self.settled, self.added = state.get("settled", 0), state.get("added", 0)
        if state.get("staged"):
            self._put_in_place(state["staged"], state.get("whole", True))
            self._note(None)

    def _read_log(self) -> tuple[int, dict] | None:
        if not self._fs.exists(self._log):
            return None
        entries = [int(f.getPath().getName()) for f in self._fs.listStatus(self._log) if f.getPath().getName().isdigit()]
        if not entries:
            return None
        jvm = self.spark.sparkContext._jvm
        stream = self._fs.open(jvm.org.apache.hadoop.fs.Path(self._log, f"{max(entries):012d}"))
        try:
            state = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return max(entries), state

    def _note(self, staged: str | None, whole: bool = False) -> None:
        """Add an entry to the log; it counts once it has its name."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        new = path(self._log, f".{uuid.uuid4().hex}")
        out = self._fs.create(new)
        out.write(json.dumps({"applied": self.applied, "staged": staged, "whole": whole, "parts": self.parts,
                              "settled": self.settled, "added": self.added}).encode())
        out.close()
        self.entry += 1
        if not self._fs.rename(new, path(self._log, f"{self.entry:012d}")):
            raise RuntimeError(f"another run writes to {self.root}")

    def _stored(self, path: str) -> DataFrame:
        return self.spark.read.schema(T.StructType([*self.schema, T.StructField("part", T.IntegerType())])).parquet(path)

    def _put_in_place(self, staged: str, whole: bool) -> None:
        """Replace the partitions that ``staged`` has, or move its files into them."""
        if whole:
            (self._stored(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("part").parquet(f"{self.root}/rows"))
            return
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for part in self._parts_in(staged):
            home = path(f"{self.root}/rows/part={part}")
            self._fs.mkdirs(home)
            for f in self._fs.listStatus(path(f"{staged}/part={part}")):
                if not self._fs.rename(f.getPath(), path(home, f.getPath().getName())):
                    raise RuntimeError(f"can't move {f.getPath()} to {home}")

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, [self.key, "part"], self.version)

    def read(self) -> DataFrame:
        """The table's rows; none before the first merge."""
        if not self.applied:
            return self.spark.createDataFrame([], self.schema)
        return self._latest(self._stored(f"{self.root}/rows")).drop("part")

    def _parts_in(self, path: str) -> list[int]:
        names = [f.getPath().getName() for f in self._fs.listStatus(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path))]
        return sorted(int(n.removeprefix("part=")) for n in names if n.startswith("part="))

    def merge(self, batch: DataFrame, names: dict[str, int]) -> list[int]:
        """Apply the rows of ``batch`` and note ``names`` (with their row counts) as applied; return the parts written to.

        A row counts instead of the stored one of its key only if its version is
        later, so applying rows again changes nothing.
        """
        part = F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int").alias("part")
        rows, size = batch.select(*self.schema.fieldNames(), part), sum(names.values())
        whole = 0 < self.settled <= self.added + size
        # A small batch gives one file a partition.
        rows = self._stored(f"{self.root}/rows").unionByName(rows) if whole else rows.repartition("part")
        staged = f"{self.root}/staged/{uuid.uuid4().hex}"
        self._latest(rows).write.partitionBy("part").parquet(staged)
        before = self.applied, self.settled, self.added
        self.applied = {**self.applied, **names}
        if whole or not self.settled:
            self.settled, self.added = self.settled + self.added + size, 0
        else:
            self.added += size
        if touched := self._parts_in(staged):
            try:
                self._note(staged, whole)
            except Exception:
                self.applied, self.settled, self.added = before
                raise
            self._put_in_place(staged, whole)
        self._note(None)
        return touched

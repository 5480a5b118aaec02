"""A keyed result table kept current by micro-batches, with exactly-once commits.

Without a transactional table format on the classpath, the table is a folder
of immutable snapshots ``batch=<id>-<attempt>``.  Each micro-batch reads the
newest committed snapshot, merges its changes and writes a new snapshot;
Spark's job commit marks it with ``_SUCCESS``.  Readers take the committed
snapshot with the highest batch id, so they never see a half-written one.

Exactly once: a micro-batch replayed after a failure finds its batch id
already committed and writes nothing; a replay of an uncommitted batch
writes a fresh attempt folder.  Nothing is overwritten; a snapshot written in
the same run is removed once two newer ones exist.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.sources.sink import hadoop_path, remove_own_folder

_NAME = re.compile(r"^batch=(-?\d+)-([0-9a-f]+)$")


class SnapshotTable:
    """Versioned snapshots of a keyed table under one folder."""

    def __init__(self, spark: SparkSession, path: str, keep: int | None = 2):
        self.spark = spark
        self.path = path.rstrip("/")
        # Snapshots this object wrote, oldest first; all but the newest
        # ``keep`` are removed once superseded (``None`` keeps every one, for
        # an append-only log).  Folders from earlier runs are never touched.
        self.keep = None if keep is None else max(2, keep)
        self._written: list[str] = []

    def _newest_first(self) -> Iterator[tuple[int, str]]:
        """Committed folders with their batch ids; each is checked when asked for."""
        fs, hpath = hadoop_path(self.spark, self.path)
        found = []
        for status in fs.listStatus(hpath) if fs.exists(hpath) else []:
            m = _NAME.match(status.getPath().getName())
            if m and status.isDirectory():
                found.append((int(m.group(1)), status.getPath().toString()))
        for batch_id, folder in sorted(found, reverse=True):
            if fs.exists(hadoop_path(self.spark, folder + "/_SUCCESS")[1]):
                yield batch_id, folder

    def committed(self) -> dict[int, str]:
        """Committed snapshot folders by batch id."""
        return dict(self._newest_first())

    def latest_id(self) -> int | None:
        return next((batch_id for batch_id, _ in self._newest_first()), None)

    def read(self) -> DataFrame | None:
        """The newest committed snapshot, or None before the first commit."""
        ids = self.committed()
        return self.spark.read.parquet(ids[max(ids)]) if ids else None

    def snapshot(self, batch_id: int) -> DataFrame | None:
        """The committed snapshot of one batch id, or None."""
        path = self.committed().get(batch_id)
        return self.spark.read.parquet(path) if path else None

    def before(self, batch_id: int) -> DataFrame | None:
        """The newest committed snapshot older than ``batch_id``, or None."""
        ids = [i for i in self.committed() if i < batch_id]
        return self.snapshot(max(ids)) if ids else None

    def read_all(self) -> DataFrame | None:
        """Every committed folder read together, or None if there is none."""
        ids = self.committed()
        return self.spark.read.parquet(*[ids[i] for i in sorted(ids)]) if ids else None

    def commit(self, batch_id: int, build: Callable[[DataFrame | None], DataFrame]) -> bool:
        """Write snapshot ``batch_id`` as ``build(previous snapshot)``.

        Returns False (and writes nothing) if that batch is already committed.
        """
        ids = self.committed()
        if batch_id in ids:
            return False
        prev = [i for i in ids if i < batch_id]
        previous = self.spark.read.parquet(ids[max(prev)]) if prev else None
        target = f"{self.path}/batch={batch_id}-{uuid.uuid4().hex[:12]}"
        build(previous).write.parquet(target)
        self._written.append(target)
        while self.keep is not None and len(self._written) > self.keep:
            remove_own_folder(self.spark, self._written.pop(0))
        return True


def upsert(previous: DataFrame | None, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``previous`` whose key is not in ``changes``, plus all of ``changes``.

    One full outer join on the keys, so ``changes`` is read once.
    """
    if previous is None:
        return changes
    p = previous.alias("p")
    c = changes.withColumn("_changed", F.lit(True)).alias("c")
    cond = [F.col(f"p.{k}") == F.col(f"c.{k}") for k in keys]
    joined = p.join(c, cond, "full_outer")
    fresh = F.col("c._changed").isNotNull()
    cols = [
        F.coalesce(F.col(f"c.{k}"), F.col(f"p.{k}")).alias(k) if k in keys
        else F.when(fresh, F.col(f"c.{k}")).otherwise(F.col(f"p.{k}")).alias(k)
        for k in changes.columns
    ]
    return joined.select(*cols)

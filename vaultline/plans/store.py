"""Insert-only table storage on a shared file system, with crash-safe appends.

Each table is a folder of Parquet files below the store root.  An append
writes the rows into a hidden staging folder (names starting with '_' are
ignored by readers), counts them from the written files, then publishes them
with one folder rename to ``load_batch=<id>``.  A job that dies before the
rename leaves nothing visible, so re-running the load inserts exactly what is
missing.  Batch ids sort by publication time and say whether the batch appends
rows or replaces the table; a reader takes the latest replacing batch and every
append after it.  Rebuilt tables (reference lists, spines, PIT tables) are thus
replaced without deleting earlier files, unless a run asks to drop those it wrote
itself.  Single writer per table is assumed.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "load_batch"


class CommitInterrupted(RuntimeError):
    """Raised by a fault hook to simulate a crash before a table's commit."""


@dataclass
class VaultStore:
    """Tables stored under ``root``; ``root`` should be a shared folder."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")
        jvm = self.spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        self.last_batch: dict[str, str] = {}
        # Table schemas seen by this store, so reads skip Parquet schema inference.
        self._schemas: dict[str, object] = {}

    # -- file system helpers -------------------------------------------------
    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _batches(self, name: str) -> list[str]:
        base = self.table_path(name)
        fs = self._fs(base)
        if not fs.exists(self._path(base)):
            return []
        out = []
        for st in fs.listStatus(self._path(base)):
            n = st.getPath().getName()
            if st.isDirectory() and n.startswith(f"{BATCH_COLUMN}="):
                out.append(n)
        return sorted(out)

    def exists(self, name: str) -> bool:
        return bool(self._batches(name))

    def _visible(self, name: str) -> list[str]:
        batches = self._batches(name)
        start = 0
        for i, b in enumerate(batches):
            if b[len(BATCH_COLUMN) + 1 + 20] == "r":
                start = i
        return batches[start:]

    def read(self, name: str) -> DataFrame | None:
        """The table's rows, or None when it holds no committed batch."""
        visible = self._visible(name)
        if not visible:
            return None
        base = self.table_path(name)
        reader = self.spark.read.option("basePath", base)
        schema = self._schemas.get(name)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(*[f"{base}/{b}" for b in visible]).drop(BATCH_COLUMN)
        self._schemas[name] = df.schema
        return df

    def count(self, name: str) -> int:
        df = self.read(name)
        return 0 if df is None else df.count()

    # -- writes ----------------------------------------------------------------
    def _stage(self, df: DataFrame, name: str, mode: str = "a") -> tuple[str, str, int]:
        # Time first so that names sort in publication order, then the batch's mode.
        batch = f"{time.time_ns():020d}{mode}{uuid.uuid4().hex[:8]}"
        staging = f"{self.table_path(name)}/_staging_{batch}"
        # The row count is collected as a metric of the write job itself.
        seen = Observation(f"rows_{batch}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").option("compression", "zstd").parquet(staging)
        self._schemas.setdefault(name, df.schema)
        return batch, staging, int(seen.get["rows"])

    def _publish(self, name: str, batch: str, staging: str) -> None:
        target = f"{self.table_path(name)}/{BATCH_COLUMN}={batch}"
        fs = self._fs(staging)
        if not fs.rename(self._path(staging), self._path(target)):
            raise OSError(f"could not publish {staging} as {target}")
        self.last_batch[name] = target

    def read_last_batch(self, name: str) -> DataFrame | None:
        """Rows published by this store's latest append or replace of ``name``."""
        path = self.last_batch.get(name)
        if path is None:
            return None
        schema = self._schemas.get(name)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def append(self, df: DataFrame, name: str, *, before_commit=None) -> int:
        """Append ``df`` to table ``name``; returns the rows inserted.

        The rows are computed and written once; later reads of ``df`` are not
        needed.  ``before_commit(name)`` is called between the write and the
        publishing rename (used to test crash recovery).
        """
        batch, staging, n = self._stage(df, name)
        if before_commit is not None:
            before_commit(name)
        if n > 0 or not self.exists(name):
            self._publish(name, batch, staging)
        else:
            self._drop_own(staging)
            self.last_batch.pop(name, None)
        return n

    def replace(self, df: DataFrame, name: str, *, drop_earlier: bool = False) -> int:
        """Replace table ``name`` in full; returns its new row count.

        Earlier batches stay on disk but are no longer read.  With ``drop_earlier`` the batch that this
        store object published last is removed once the new one is visible, which suits large tables.
        """
        batch, staging, n = self._stage(df, name, "r")
        earlier = self.last_batch.get(name)
        self._publish(name, batch, staging)
        if drop_earlier and earlier is not None:
            self._drop_own(earlier)
        return n

    def _drop_own(self, path: str) -> None:
        # Only folders that this object wrote itself are removed.
        self._fs(path).delete(self._path(path), True)


def new_store(spark: SparkSession, base: str, label: str) -> VaultStore:
    """A fresh store in a new folder ``<base>/<label>-<id>``."""
    return VaultStore(spark, f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}")

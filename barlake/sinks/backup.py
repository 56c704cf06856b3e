"""A snapshot store for table backups.

Layout under a backup root::

    <root>/snapshot=<yyyyMMdd_HHmmss>/table=<name>/part-*.parquet   (zstd-compressed copies)
    <root>/manifest/snapshot=<stamp>/part-*.parquet                 (written last)

Copies run as ordinary parallel Parquet writes; only row counts and file sizes (metadata) reach
the driver.  A snapshot without a manifest is incomplete and is refused by restore.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake import constants as C
from barlake.operators.backups import multiset_equal
from barlake.session import made_here

log = logging.getLogger(__name__)

MANIFEST = T.StructType([
    T.StructField("snapshot_stamp", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()), T.StructField("byte_size", T.LongType()),
])


class BackupError(RuntimeError):
    """A backup is missing, empty or disagrees with its manifest."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files below ``path`` (a metadata listing, no data is read)."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (a metadata call)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


class SnapshotStore:
    """Write, check, restore and expire table snapshots under one backup root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    def snapshot_dir(self, stamp: str) -> str:
        return f"{self.root}/snapshot={stamp}"

    def backup(self, tables: dict[str, DataFrame], now: dt.datetime) -> DataFrame:
        """Copy every table under ``snapshot=<stamp>``, then write the manifest; returns it."""
        stamp = now.strftime("%Y%m%d_%H%M%S")
        rows = []
        for name, df in tables.items():
            path = f"{self.snapshot_dir(stamp)}/table={name}"
            # The row count is collected as a side metric of the copy itself, not a second scan.
            obs = Observation(f"backup_{name}")
            df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite") \
                .option("compression", "zstd").parquet(path)
            rows.append((stamp, name, int(obs.get["rows"]), folder_bytes(self.spark, path)))
        self._written.add(self.snapshot_dir(stamp))
        manifest = self.spark.createDataFrame(rows, MANIFEST)
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/manifest/snapshot={stamp}")
        log.info("backup %s: %d bytes", stamp, sum(r[3] for r in rows))
        return self.manifest(stamp)

    def manifest(self, stamp: str) -> DataFrame:
        return self.spark.read.schema(MANIFEST).parquet(f"{self.root}/manifest/snapshot={stamp}")

    def total_bytes(self, stamp: str) -> int:
        return folder_bytes(self.spark, self.snapshot_dir(stamp))

    def verify(self, stamp: str) -> list[dict]:
        """Check the manifest exists, lists only non-empty tables, and each copy matches it."""
        mpath = f"{self.root}/manifest/snapshot={stamp}"
        if not path_exists(self.spark, mpath):
            raise BackupError(f"snapshot {stamp} has no manifest")
        entries = [r.asDict() for r in self.manifest(stamp).collect()]
        if not entries:
            raise BackupError(f"snapshot {stamp} lists no tables")
        for e in entries:
            if not e["row_count"] or e["row_count"] <= 0:
                raise BackupError(f"table {e['table_name']} in snapshot {stamp} is empty")
            copy = f"{self.snapshot_dir(stamp)}/table={e['table_name']}"
            if not path_exists(self.spark, copy):
                raise BackupError(f"copy of {e['table_name']} is missing")
            n = self.spark.read.parquet(copy).count()
            if n != e["row_count"]:
                raise BackupError(f"copy of {e['table_name']} holds {n} rows, manifest says {e['row_count']}")
        return entries

    def restore(self, stamp: str, targets: dict[str, str]) -> DataFrame:
        """Verify the snapshot, then overwrite each target table path with its copy.

        Nothing is replaced unless every check passes.  Returns (table_name, row_count,
        matches): matches is true when the restored rows equal the copy as a multiset.
        """
        entries = self.verify(stamp)
        listed = {e["table_name"] for e in entries}
        missing = set(targets) - listed
        if missing:
            raise BackupError(f"snapshot {stamp} lacks tables {sorted(missing)}")
        out = []
        for name, target in targets.items():
            copy = self.spark.read.parquet(f"{self.snapshot_dir(stamp)}/table={name}")
            copy.write.mode("overwrite").parquet(target)
            restored = self.spark.read.parquet(target)
            out.append((name, restored.count(), multiset_equal(restored, copy)))
        schema = "table_name string, row_count bigint, matches boolean"
        return self.spark.createDataFrame(out, schema)

    def stamps(self, folder: str = "") -> list[str]:
        """Stamps of the snapshots below the root, or of those with a manifest, newest first."""
        fs, root = _fs(self.spark, f"{self.root}{folder}")
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        return sorted((n.split("=", 1)[1] for n in names if n.startswith("snapshot=")), reverse=True)

    def manifests(self) -> DataFrame:
        """The manifest rows of all complete snapshots."""
        complete = self.stamps("/manifest")
        if not complete:
            return self.spark.createDataFrame([], MANIFEST)
        return self.spark.read.schema(MANIFEST).parquet(*[f"{self.root}/manifest/snapshot={s}" for s in complete])

    def expire(self, keep: int = C.SNAPSHOTS_KEPT) -> list[str]:
        """The snapshots beyond the newest ``keep`` complete ones, whichever run wrote them.

        What the root holds is all that a run knows of earlier ones.  An incomplete snapshot counts for
        nothing, and expires once a complete one is newer.  Snapshots that this store wrote, and all of a
        root that this process made, are removed, manifest first, so that a half-removed snapshot is
        never restored.  Others are left for the owner of the backup root to remove.
        """
        kept = self.stamps("/manifest")[:keep]
        expired = [s for s in self.stamps() if kept and s < kept[0] and s not in kept]
        fs, _ = _fs(self.spark, self.root)
        for stamp in expired:
            path = self.snapshot_dir(stamp)
            if path in self._written or made_here(path):
                for part in (f"{self.root}/manifest/snapshot={stamp}", path):
                    fs.delete(_fs(self.spark, part)[1], True)
                self._written.discard(path)
        return [self.snapshot_dir(stamp) for stamp in expired]

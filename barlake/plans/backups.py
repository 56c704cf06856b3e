"""Backup jobs: copy, restore, readiness and retention of table snapshots."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import constants as C
from barlake.functions.text import ntz_literal
from barlake.operators import backups as ops
from barlake.session import new_work_dir
from barlake.sinks.backup import BackupError, SnapshotStore, _fs
from barlake.tables import BACKUP_CATALOG, read_table

log = logging.getLogger(__name__)

BACKUP_TIME = dt.datetime(2025, 1, 2, 3, 0, 0)
STORED_TABLES = ("market_bars", "synced_records", "workflow_runs")
# The column that tells since when a stored table holds a row.
STAMPS = {"market_bars": "loaded_at", "synced_records": "synced_at", "workflow_runs": "started_at"}


def table_backup(spark: SparkSession, root: str, now: dt.datetime = BACKUP_TIME,
                 backup_root: str | None = None) -> DataFrame:
    """Back up the stored tables into one timestamped snapshot; returns the manifest rows."""
    store = SnapshotStore(spark, backup_root or new_work_dir(spark, "backups"))
    return store.backup({t: read_table(spark, root, t) for t in STORED_TABLES}, now)


def table_restore(spark: SparkSession, root: str, now: dt.datetime = BACKUP_TIME,
                  work_root: str | None = None) -> DataFrame:
    """Back up the stored tables, then restore them from that backup into live copies.

    The live tables are copies this job makes under its work folder, so restoring over them
    replaces nothing it did not create.  Returns one row per table with the restored count and
    whether the restored rows equal the backed-up rows; no rows if a check refuses the restore.
    """
    work = work_root or new_work_dir(spark, "restore")
    live = {t: f"{work}/live/{t}" for t in STORED_TABLES}
    for t, path in live.items():
        read_table(spark, root, t).write.mode("overwrite").parquet(path)
    store = SnapshotStore(spark, f"{work}/backups")
    store.backup({t: spark.read.parquet(p) for t, p in live.items()}, now)
    try:
        return store.restore(now.strftime("%Y%m%d_%H%M%S"), live)
    except BackupError as exc:
        log.warning("nothing restored: %s", exc)
        return spark.createDataFrame([], "table_name string, row_count long, matches boolean")


def backup_rotation(spark: SparkSession, root: str, nights: int = 9, last: dt.datetime = BACKUP_TIME) -> DataFrame:
    """Run the nightly backup on successive nights, up to ``last``, and list what is left of it.

    Every run copies the rows that the tables held at its time into one backup place, which this job
    makes, and then removes all but the newest seven backups.  Returns rows per backup and table.
    """
    place = new_work_dir(spark, "backup_rotation")
    for ago in reversed(range(nights)):
        now = last - dt.timedelta(days=ago)
        held = {name: F.coalesce(F.col(stamp) <= ntz_literal(now), F.lit(True)) for name, stamp in STAMPS.items()}
        store = SnapshotStore(spark, place)
        store.backup({name: read_table(spark, root, name).where(held[name]) for name in STORED_TABLES}, now)
        store.expire()
    return SnapshotStore(spark, place).manifests().select("snapshot_stamp", "table_name", "row_count")


def backup_readiness(spark: SparkSession, root: str) -> DataFrame:
    """For each listed snapshot, whether every table in it can be restored."""
    return ops.backup_readiness(read_table(spark, root, "backup_catalog"))


def snapshot_retention(spark: SparkSession, root: str, keep: int = C.SNAPSHOTS_KEPT, store_dir: str | None = None) -> DataFrame:
    """Keep the newest ``keep`` snapshots of the backup catalog and drop the rest.

    The catalog is laid out as a snapshot-partitioned table in a folder this job creates; the
    expired snapshot partitions are deleted from it and the retained lines are returned.
    """
    catalog = read_table(spark, root, "backup_catalog")
    store = store_dir or new_work_dir(spark, "catalog")
    catalog.write.mode("overwrite").partitionBy("snapshot_stamp").parquet(store)
    for row in ops.expired_stamps(catalog, keep).collect():
        fs, p = _fs(spark, f"{store}/snapshot_stamp={row.snapshot_stamp}")
        fs.delete(p, True)
    kept = spark.read.schema(BACKUP_CATALOG).parquet(store)
    return kept.select(*[F.col(c) for c in catalog.columns])

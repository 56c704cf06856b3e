"""Table backups: manifests, readiness, restore checks and snapshot retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake import constants as C


def backup_readiness(catalog: DataFrame) -> DataFrame:
    """Per snapshot: tables listed, tables complete enough to restore, total rows, usable flag.

    Exact repeated manifest lines count once.  A table is complete when one of its lines has
    status 'complete', a row count and a positive byte size.
    """
    # One snapshot holds one line per table, so partitioning by snapshot is bounded and serves
    # the de-duplication and both aggregations without further shuffles.
    lines = catalog.repartition("snapshot_stamp").dropDuplicates()
    complete = ((F.col("status") == "complete") & F.col("row_count").isNotNull() & (F.col("byte_size") > 0))
    per_table = lines.groupBy("snapshot_stamp", "table_name").agg(
        F.max(complete.cast("int")).alias("_complete"), F.sum("row_count").alias("_rows"))
    out = per_table.groupBy("snapshot_stamp").agg(
        F.count(F.lit(1)).alias("tables"), F.sum("_complete").cast("long").alias("complete_tables"),
        F.sum("_rows").cast("long").alias("total_rows"))
    return out.withColumn("usable", F.col("complete_tables") == F.col("tables"))


def retained_stamps(catalog: DataFrame, keep: int = C.SNAPSHOTS_KEPT) -> DataFrame:
    """The ``keep`` newest distinct snapshot stamps (yyyyMMdd_HHmmss text sorts in time order).

    The limit is the feature: at most ``keep`` rows, so the result can be broadcast.
    """
    return catalog.select("snapshot_stamp").distinct().orderBy(F.desc("snapshot_stamp")).limit(keep)


def apply_retention(catalog: DataFrame, keep: int = C.SNAPSHOTS_KEPT) -> DataFrame:
    """Catalog lines of the retained snapshots, repeated lines as stored."""
    return catalog.join(F.broadcast(retained_stamps(catalog, keep)), "snapshot_stamp", "left_semi").select(
        *catalog.columns)


def expired_stamps(catalog: DataFrame, keep: int = C.SNAPSHOTS_KEPT) -> DataFrame:
    """Snapshot stamps beyond the newest ``keep``, whose data retention removes."""
    stamps = catalog.select("snapshot_stamp").distinct()
    return stamps.join(F.broadcast(retained_stamps(catalog, keep)), "snapshot_stamp", "left_anti")


def multiset_equal(a: DataFrame, b: DataFrame) -> bool:
    """True when two frames hold the same rows with the same multiplicities (NaN equals NaN)."""
    return a.count() == b.count() and a.exceptAll(b).isEmpty()

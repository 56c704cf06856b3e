"""Path-based Parquet tables written by the jobs.

Stored bars are partitioned by ``bar_month`` and sorted by (symbol, date) inside each file, so a date
predicate prunes partitions and a symbol predicate skips row groups.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import constants as C
from barlake.operators import keys
from barlake.sinks.backup import path_exists
from barlake.tables import AUDIT_LOG, MARKET_COLUMNS, STAGING_COLUMNS

log = logging.getLogger(__name__)
PARTITION = "bar_month"


def read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """Read a Parquet path, or None when nothing has been written there yet."""
    if not path_exists(spark, path):
        return None
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION, F.date_format("date", "yyyy-MM"))


def cluster_by_month(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Lay rows out for a month-partitioned write: range-partitioned by (month, symbol) and sorted
    by (month, symbol, date) inside each task.

    Each task writes a contiguous slice of symbols of one or a few months, so a month spreads over
    as many files as its size needs (never one task per month), and every file is sorted by
    symbol, which lets Parquet statistics skip row groups on symbol predicates.  ``tasks`` defaults to
    the session's number of shuffle partitions.
    """
    dealt = df.repartitionByRange(*([tasks] if tasks else []), PARTITION, "symbol")
    return dealt.sortWithinPartitions(PARTITION, "symbol", "date")


def write_market_table(merged: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the bar table partitioned by month, each file sorted by (symbol, date)."""
    (cluster_by_month(_with_month(merged.select(*MARKET_COLUMNS)))
     .write.mode(mode).partitionBy(PARTITION).parquet(path))


def write_snapshot(batch: DataFrame, root: str | None, now: dt.datetime) -> str | None:
    """Write the transformed batch to ``<root>/market_data_<yyyyMMdd_HHmmss>``, replacing it.

    Returns the folder, or None when no root is configured (the snapshot is then skipped).
    """
    if not root:
        log.info("no snapshot root configured; snapshot skipped")
        return None
    stamp = now.strftime("%Y%m%d_%H%M%S")
    path = f"{root.rstrip('/')}/{C.SNAPSHOT_PREFIX}{stamp}"
    batch.select(*STAGING_COLUMNS).write.mode("overwrite").parquet(path)
    return path


def max_existing_id(spark: SparkSession, path: str, id_col: str = "id") -> int:
    """Greatest id of the table at ``path``; 0 when nothing has been written there."""
    existing = read_or_none(spark, path)
    return 0 if existing is None else keys.max_id(existing, id_col)


def append_with_ids(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Append rows to the table at ``path`` with ids continuing after its greatest id.

    ``rows`` may carry provisional ids; they are replaced.  Returns the appended rows read back.
    """
    base = max_existing_id(spark, path)
    cols = rows.columns
    numbered = keys.assign_ids(rows.drop("id") if "id" in cols else rows, base)
    numbered = numbered.select(*(["id"] + [c for c in cols if c != "id"]))
    numbered.write.mode("append").parquet(path)
    return spark.read.parquet(path).where(F.col("id") > base)


def append_audit(spark: SparkSession, path: str, run_id: str, started: dt.datetime, status: str,
                 records: int, error: str | None) -> None:
    """Append one etl_audit_log row for a finished run of the market job."""
    ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    base = max_existing_id(spark, path)
    row = [(base + 1, run_id, started, ended, status, int(records), error, (ended - started).total_seconds())]
    spark.createDataFrame(row, AUDIT_LOG).write.mode("append").parquet(path)

"""Staged load of a transformed bar batch into a relational database over JDBC.

Executors insert the batch into a per-run staging table in pages (JDBC ``batchsize``), with at
most ``num_partitions`` connections.  One merge statement then moves staging into the target
inside a single transaction on one connection; the staging table is dropped afterwards.  Each
executor partition commits on its own, so the target is only ever written by the merge: a failure
before or during the merge leaves the target as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from barlake import constants as C
from barlake.operators.keys import assert_unique_keys
from barlake.tables import STAGING_COLUMNS

UPDATED = ["open", "high", "low", "close", "volume", "daily_return", "volatility", "price_range",
           "price_range_pct", "ma_5", "ma_10"]

# Upsert on (symbol, date) in PostgreSQL syntax: matched rows take the new prices and indicators
# and a fresh loaded_at; id, dividends, stock_splits and extracted_at keep their stored values.
MERGE_TEMPLATE = (
    "INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
    "ON CONFLICT (symbol, date) DO UPDATE SET {updates}, loaded_at = CURRENT_TIMESTAMP"
)


def merge_statement(target: str, staging: str) -> str:
    """The upsert statement moving staging rows into the target on (symbol, date)."""
    cols = ", ".join(STAGING_COLUMNS)
    updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in UPDATED)
    return MERGE_TEMPLATE.format(target=target, staging=staging, cols=cols, updates=updates)


def load_bars_jdbc(batch: DataFrame, url: str, target: str, properties: dict[str, str],
                   page_size: int = C.JDBC_PAGE_ROWS, num_partitions: int = 8, staging: str | None = None) -> int:
    """Load ``batch`` into ``target`` through a staging table; returns the rows staged.

    Raises before any write when the batch has a NULL or repeated (symbol, date).
    """
    assert_unique_keys(batch)
    spark = batch.sparkSession
    staging = staging or f"{target}_staging_{uuid.uuid4().hex[:8]}"
    rows = batch.select(*STAGING_COLUMNS).persist()
    try:
        n = rows.count()
        (rows.coalesce(num_partitions).write.format("jdbc").option("url", url).option("dbtable", staging)
         .option("batchsize", page_size).options(**properties).mode("overwrite").save())
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in properties.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(url, props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            try:
                stmt.executeUpdate(merge_statement(target, staging))
                conn.commit()
            except Exception:
                conn.rollback()
                raise
            finally:
                stmt.executeUpdate(f"DROP TABLE IF EXISTS {staging}")
                conn.commit()
                stmt.close()
        finally:
            conn.close()
        return n
    finally:
        rows.unpersist()

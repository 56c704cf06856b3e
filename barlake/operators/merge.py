"""Keyed merges (upserts) expressed as joins, for Parquet tables without MERGE support.

Both merges are full outer joins on the key with presence flags and one ``when`` per column, not
``coalesce``: an incoming NULL must overwrite the stored value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake import constants as C
from barlake.functions.text import ntz_literal
from barlake.operators.keys import assign_ids, max_id
from barlake.tables import MARKET_COLUMNS

# Columns a bar update takes from the batch; the rest (id, dividends, stock_splits, extracted_at)
# keep their stored values.
BAR_UPDATE_COLUMNS = ["open", "high", "low", "close", "volume", "daily_return", "volatility",
                      "price_range", "price_range_pct", "ma_5", "ma_10"]
BAR_KEEP_COLUMNS = ["id", "dividends", "stock_splits", "extracted_at"]


def join_bars(target: DataFrame, batch: DataFrame, now: dt.datetime) -> DataFrame:
    """The merge of a transformed bar batch into the stored bar table, before new ids.

    * matched on (symbol, date): the batch's prices and indicators (NULL included), the stored
      id, dividends, stock_splits and extracted_at; ``loaded_at = now``;
    * only stored (and every stored row with a NULL symbol): unchanged;
    * only in the batch: the batch's columns, ``loaded_at = now`` and a NULL id.

    Adds ``_in_t`` (the row existed before).  The batch must have unique, non-NULL keys.
    """
    now_lit = ntz_literal(now)
    t = target.select(*MARKET_COLUMNS).withColumn("_in_t", F.lit(True))
    b = batch.select(*[c for c in MARKET_COLUMNS if c not in ("id", "loaded_at")]).withColumn("_in_b", F.lit(True))
    keys = ["symbol", "date"]
    j = t.alias("t").join(b.alias("b"), on=[F.col("t.symbol") == F.col("b.symbol"),
                                             F.col("t.date") == F.col("b.date")], how="full_outer")
    in_t, in_b = F.col("t._in_t").isNotNull(), F.col("b._in_b").isNotNull()
    cols = {}
    for c in MARKET_COLUMNS:
        if c in keys:
            cols[c] = F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}"))
        elif c == "id":
            cols[c] = F.col("t.id")
        elif c == "loaded_at":
            cols[c] = F.when(in_b, now_lit).otherwise(F.col("t.loaded_at"))
        elif c in BAR_UPDATE_COLUMNS:
            cols[c] = F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}"))
        else:
            cols[c] = F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}"))
    return j.select(*[cols[c].alias(c) for c in MARKET_COLUMNS], in_t.alias("_in_t"))


def number_new_rows(joined: DataFrame, start_id: int) -> DataFrame:
    """Stored rows as joined, plus new rows numbered start_id+1 .. start_id+n.

    Both halves read ``joined``; persist it first so the join runs once.
    """
    existing = joined.where("_in_t").drop("_in_t")
    fresh = assign_ids(joined.where(~F.col("_in_t")).drop("_in_t", "id"), start_id).select(*MARKET_COLUMNS)
    return existing.unionByName(fresh)


def merge_bars(target: DataFrame, batch: DataFrame, now: dt.datetime, start_id: int | None = None) -> DataFrame:
    """Upsert a transformed bar batch into the stored bar table on (symbol, date).

    See :func:`join_bars` for the column rules; new keys get ids above ``start_id`` (default: the
    greatest stored id).
    """
    base = max_id(target) if start_id is None else start_id
    return number_new_rows(join_bars(target, batch, now), base)


def new_bar_keys(target: DataFrame, batch: DataFrame) -> DataFrame:
    """(symbol, date) keys of the batch with no stored row; stored NULL symbols match nothing."""
    stored = target.where(F.col("symbol").isNotNull()).select("symbol", "date")
    return batch.select("symbol", "date").distinct().join(stored, ["symbol", "date"], "left_anti")


def surrogate_ids(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Ids m+1 .. m+n for the batch's n new keys, m being the greatest stored id (0 when empty)."""
    return assign_ids(new_bar_keys(target, batch), max_id(target)).select("symbol", "date", "id")


SYNC_COLUMNS = ["id", "name", "value", "status", "synced_at", "source"]


def last_record_per_id(records: DataFrame, order_cols=("synced_at", "response_id", "position")) -> DataFrame:
    """The winning record per id: the greatest (fetched_at, response_id, position).

    ``max_by`` combines map-side, so an id repeated across many pulls shuffles one row per task.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    payload = F.struct("name", "value", "status", "synced_at", "source")
    return (records.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.max_by(payload, order).alias("_w")).select("id", "_w.*"))


def merge_sync(target: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert one winning record per id into the stored sync table.

    Matched ids take name, value, status and synced_at (NULL included) and keep their source;
    new ids are inserted with source 'api'; other stored rows are unchanged.
    """
    t = target.select(*SYNC_COLUMNS).withColumn("_in_t", F.lit(True))
    b = winners.select("id", "name", "value", "status", "synced_at").withColumn("_in_b", F.lit(True))
    j = t.alias("t").join(b.alias("b"), F.col("t.id") == F.col("b.id"), "full_outer")
    in_t, in_b = F.col("t._in_t").isNotNull(), F.col("b._in_b").isNotNull()
    out = {"id": F.when(in_t, F.col("t.id")).otherwise(F.col("b.id"))}
    for c in ("name", "value", "status", "synced_at"):
        out[c] = F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}"))
    out["source"] = F.when(in_t, F.col("t.source")).otherwise(F.lit(C.SYNC_SOURCE))
    return j.select(*[out[c].alias(c) for c in SYNC_COLUMNS])

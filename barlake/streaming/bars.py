"""The bar load stream: each landed extraction is transformed and upserted into the bar table.

The table is month-partitioned; a batch rewrites only the months it touches.  Every row carries
``_values_at``, the extraction time of the values it holds, so applying extractions in any
arrival order gives the result of applying them in extraction order, and a duplicate landing of
an extraction changes nothing.  An extraction may land in parts: its rows are kept, and each part
recomputes the indicators of the whole series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.text import ntz_literal
from barlake.operators import indicators as ind
from barlake.operators.keys import assert_unique_keys, assign_ids, max_id
from barlake.operators.merge import BAR_UPDATE_COLUMNS
from barlake.sinks.tables import PARTITION, cluster_by_month
from barlake.streaming.common import (
    batch_folders,
    batch_time,
    mark_seeded,
    read_latest_before,
    run,
    seeded_buckets,
    stream_source,
)
from barlake.tables import BAR_EXTRACTS, MARKET_BARS, MARKET_COLUMNS
from barlake.session import reliable_checkpoint

STATE = T.StructType(MARKET_BARS.fields + [
    T.StructField("_values_at", T.TimestampNTZType()), T.StructField("_from_target", T.BooleanType()),
    T.StructField(PARTITION, T.StringType())])
STATE_COLUMNS = MARKET_COLUMNS + ["_values_at", "_from_target"]
KEEP = ["dividends", "stock_splits", "extracted_at"]
LANDED = T.StructType(BAR_EXTRACTS.fields + [T.StructField("batch_id", T.LongType())])


def _write_months(df: DataFrame, path: str, dynamic: bool = True) -> None:
    out = cluster_by_month(df.withColumn(PARTITION, F.date_format("date", "yyyy-MM")), ind.task_count(df))
    w = out.write.mode("overwrite").partitionBy(PARTITION)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def _ids_dir(path: str) -> str:
    return f"{path}_batch_ids"


def _record_max_id(spark: SparkSession, path: str, batch_id: int, value: int) -> None:
    """One row per batch with the greatest id in the table after it, so the next batch need not
    scan the table's id column."""
    spark.createDataFrame([(int(value),)], "max_id bigint").write.mode("overwrite").parquet(
        f"{_ids_dir(path)}/batch_id={batch_id}")


def _id_base(spark: SparkSession, path: str, batch_id: int) -> int:
    """Ids of this batch's new keys start above this value.

    Normally the greatest id after the earlier batches.  When this batch already left a manifest
    (a replay after a partial write), new keys are numbered above what that attempt used, so ids
    stay unique whichever months the first attempt managed to commit.
    """
    # Manifests are cumulative, so the latest one at or before this batch is enough.
    manifest = read_latest_before(spark, _ids_dir(path), batch_id + 1)
    if manifest is None:
        return max_id(spark.read.schema(STATE).parquet(path))
    return int(manifest.agg(F.max("max_id")).first()[0] or 0)


def init_state(spark: SparkSession, stored: DataFrame, path: str) -> None:
    """Seed the bar table from the stored table (its values have no known extraction time)."""
    if seeded_buckets(spark, path) is None:
        seeded = stored.select(*MARKET_COLUMNS).withColumns(
            {"_values_at": F.lit(None).cast("timestamp_ntz"), "_from_target": F.lit(True)})
        _write_months(seeded, path, dynamic=False)
        _record_max_id(spark, path, -1, max_id(stored))
        mark_seeded(spark, path)


def whole_series(spark: SparkSession, batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """All rows landed so far of every series (one symbol in one extraction) in a micro-batch.

    Exact repeats count once.  Each batch keeps its series whole beside the table, so the latest batch
    that holds a series has all of it.  The rows are sorted by extraction, so that later batches skip
    what they don't need.
    """
    folder = f"{path}_landed"
    rows = batch.select(*BAR_EXTRACTS.names)
    if any(b < batch_id for b in batch_folders(spark, folder)):
        span = rows.agg(F.min("extracted_at").cast("string"), F.max("extracted_at").cast("string")).first()
        first, last = (F.lit(t).cast("timestamp_ntz") for t in span)
        earlier = (spark.read.schema(LANDED).parquet(folder)
                   .where((F.col("batch_id") < batch_id) & F.col("extracted_at").between(first, last)))
        touched = rows.select("symbol", "extracted_at").distinct().alias("b")
        same = [F.col(f"e.{n}").eqNullSafe(F.col(f"b.{n}")) for n in ("symbol", "extracted_at")]
        latest = F.max("batch_id").over(Window.partitionBy("symbol", "extracted_at"))
        known = (earlier.alias("e").join(touched, same, "left_semi")
                 .withColumn("_latest", latest).where("batch_id = _latest"))
        rows = rows.unionByName(known.select(*rows.columns)).dropDuplicates()
    target = f"{folder}/batch_id={batch_id}"
    rows.sortWithinPartitions("extracted_at", "symbol").write.mode("overwrite").parquet(target)
    return spark.read.schema(BAR_EXTRACTS).parquet(target)


def batch_updates(extracts: DataFrame) -> DataFrame:
    """Per (symbol, date) kept by some extraction in the batch: the latest values and the earliest
    extraction's dividends, splits and time.  Of differing rows in one extraction, the greatest and the
    smallest count."""
    # Bars are dealt out before they are grouped: a task that computes series needn't sort them again.
    kept = ind.extraction_indicators(extracts).repartition(ind.task_count(extracts), "symbol", "date")
    latest = F.max(F.struct(F.col("extracted_at").alias("_values_at"), *BAR_UPDATE_COLUMNS))
    earliest = F.min(F.struct("extracted_at", "dividends", "stock_splits"))
    return (kept.groupBy("symbol", "date").agg(latest.alias("l"), earliest.alias("e"))
            .select("symbol", "date", "l.*", "e.*"))


def merge_extractions(state: DataFrame, updates: DataFrame, now: dt.datetime, start_id: int):
    """Apply batch updates to the touched part of the table (see module notes for the rules).

    Returns the merged rows and the persisted join they read, to be released after use.
    """
    t, b = state.alias("t"), updates.withColumn("_in_b", F.lit(True)).alias("b")
    j = t.join(b, [F.col("t.symbol") == F.col("b.symbol"), F.col("t.date") == F.col("b.date")], "full_outer")
    in_t, in_b = F.col("t.id").isNotNull(), F.col("b._in_b").isNotNull()
    changed = ~F.struct(*[f"b.{c}" for c in BAR_UPDATE_COLUMNS]).eqNullSafe(F.struct(*[f"t.{c}" for c in BAR_UPDATE_COLUMNS]))
    newer = in_b & (~in_t | F.col("t._values_at").isNull() | (F.col("b._values_at") > F.col("t._values_at"))
                    | ((F.col("b._values_at") == F.col("t._values_at")) & changed))
    earlier_origin = in_b & ~F.coalesce(F.col("t._from_target"), F.lit(False)) & \
        (~in_t | (F.col("b.extracted_at") < F.col("t.extracted_at")))
    cols = {"id": F.col("t.id"), "symbol": F.coalesce("t.symbol", "b.symbol"),
            "date": F.coalesce("t.date", "b.date"), "_from_target": F.coalesce("t._from_target", F.lit(False))}
    for c in BAR_UPDATE_COLUMNS + ["_values_at"]:
        cols[c] = F.when(newer, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}"))
    for c in KEEP:
        cols[c] = F.when(earlier_origin, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}"))
    cols["loaded_at"] = F.when(newer, ntz_literal(now)).otherwise(F.col("t.loaded_at"))
    merged = j.select(*[cols[c].alias(c) for c in STATE_COLUMNS], in_t.alias("_in_t")).persist()
    existing = merged.where("_in_t").drop("_in_t")
    fresh = assign_ids(merged.where(~F.col("_in_t")).drop("_in_t", "id"), start_id).select(*STATE_COLUMNS)
    # The result is checkpointed by the caller, after which the joined rows are released.
    return existing.unionByName(fresh), merged


def process_bar_batch(spark: SparkSession, batch: DataFrame, batch_id: int, path: str) -> None:
    """Transform and upsert one micro-batch of landed extractions into the table at ``path``."""
    updates = batch_updates(whole_series(spark, batch, batch_id, path)).persist()
    try:
        assert_unique_keys(updates)
        state = spark.read.schema(STATE).parquet(path)
        # The months a batch touches are few (bounded by its date span); a literal list prunes
        # partitions when the table is listed, so untouched months are never read.
        months = [r[0] for r in updates.select(F.date_format("date", "yyyy-MM")).distinct().collect()]
        touched = state.where(F.col(PARTITION).isin(months)).select(*STATE_COLUMNS)
        base = _id_base(spark, path, batch_id)
        result, joined = merge_extractions(touched, updates, batch_time(), base)
        merged = reliable_checkpoint(result)
        joined.unpersist()
        # The manifest goes first: a replay after a partial month write then numbers above it.
        _record_max_id(spark, path, batch_id, max(base, max_id(merged)))
        _write_months(merged, path)
    finally:
        updates.unpersist()


def start_bar_stream(spark: SparkSession, source_path: str, stored: DataFrame, out_dir: str,
                     checkpoint: str | None = None, available_now: bool = True,
                     max_files_per_trigger: int | None = None):
    """Run the bar load stream over landed extraction files into ``<out_dir>/market_data``."""
    path = f"{out_dir}/market_data"
    init_state(spark, stored, path)
    source = stream_source(spark, source_path, BAR_EXTRACTS, max_files_per_trigger)
    writer = (source.writeStream.foreachBatch(lambda df, bid: process_bar_batch(spark, df, bid, path))
              .option("checkpointLocation", checkpoint or f"{out_dir}/_checkpoint"))
    return run(writer, available_now)


def current_bar_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The bar table as the stream has left it, with the stored-table columns."""
    return spark.read.schema(STATE).parquet(f"{out_dir}/market_data").select(*MARKET_COLUMNS)

"""The sync stream: landed API responses are projected, keyed and merged into the sync table.

The table is hash-bucketed by id (``id_bucket``); a micro-batch rewrites only the buckets its ids
fall in (dynamic partition overwrite of a checkpointed merge), so a small pull does not rewrite
the whole table.  Each row remembers the fetch order of the record that set it, and a record
replaces a row only when it is later: batches landing out of time order still leave the last
record per id in fetch order, and a replayed or partially committed batch changes nothing the
second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake import constants as C
from barlake.operators import records as rec
from barlake.session import reliable_checkpoint
from barlake.sinks.commits import CommitLog
from barlake.sinks.landing import Landing
from barlake.sources.api import Service
from barlake.streaming.common import batch_folders, mark_seeded, read_latest_before, run, seeded_buckets, stream_source
from barlake.tables import SYNC_RESPONSES, SYNCED_RECORDS

COLUMNS = SYNCED_RECORDS.fieldNames()
BUCKET = "id_bucket"
#: Fewest buckets of a table.
BUCKETS = 64
ORDER_TYPE = "struct<synced_at:timestamp_ntz,response_id:bigint,position:int>"
STATE = T.StructType(SYNCED_RECORDS.fields + [
    T.StructField("_order", T.StructType([T.StructField("synced_at", T.TimestampNTZType()),
                                          T.StructField("response_id", T.LongType()),
                                          T.StructField("position", T.IntegerType())])),
    T.StructField(BUCKET, T.IntegerType())])


def bucket_of(id_col, buckets: int):
    """The hash bucket of an id, in [0, buckets)."""
    return F.pmod(F.xxhash64(id_col), F.lit(buckets)).cast("int")


def _write_buckets(df: DataFrame, table_dir: str, buckets: int, dynamic: bool = True) -> None:
    out = df.withColumn(BUCKET, bucket_of(F.col("id"), buckets)).repartition(BUCKET).sortWithinPartitions("id")
    w = out.write.mode("overwrite").partitionBy(BUCKET)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(table_dir)


def init_state(spark: SparkSession, stored: DataFrame, table_dir: str, buckets: int | None = None) -> None:
    """Seed the sync table from the stored table (its rows carry no fetch order).

    By default a bucket gets about a million records.  A seed that was cut short is written anew; a
    finished one keeps its bucket count for good.
    """
    if seeded_buckets(spark, table_dir) is None:
        buckets = buckets or max(BUCKETS, stored.count() // 1_000_000)
        seeded = stored.select(*COLUMNS).withColumn("_order", F.lit(None).cast(ORDER_TYPE))
        _write_buckets(seeded, table_dir, buckets, dynamic=False)
        mark_seeded(spark, table_dir, buckets)


def merge_ordered(state: DataFrame, projected: DataFrame) -> DataFrame:
    """Merge projected records into the state, last record per id in fetch order winning.

    A record replaces a row only when it is later than the record that set the row; rows from the
    seeded table yield to any record.  Matched rows keep their source; new ids get 'api'.
    """
    order = F.struct("synced_at", "response_id", "position")
    winners = (projected.where(F.col("id").isNotNull()).groupBy("id")
               .agg(F.max_by(F.struct("name", "value", "status", "synced_at", order.alias("_order")), order).alias("w"))
               .select("id", "w.*"))
    t, b = state.alias("t"), winners.withColumn("_in_b", F.lit(True)).alias("b")
    j = t.join(b, F.col("t.id") == F.col("b.id"), "full_outer")
    in_t = F.col("t.id").isNotNull()
    take_b = F.col("b._in_b").isNotNull() & (~in_t | F.col("t._order").isNull() | (F.col("b._order") > F.col("t._order")))
    cols = {"id": F.coalesce(F.col("t.id"), F.col("b.id"))}
    for c in ("name", "value", "status", "synced_at", "_order"):
        cols[c] = F.when(take_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}"))
    cols["source"] = F.when(in_t, F.col("t.source")).otherwise(F.lit(C.SYNC_SOURCE))
    return j.select(*[cols[c].alias(c) for c in COLUMNS + ["_order"]])


def batch_cycles(batch: DataFrame, projected: DataFrame) -> DataFrame:
    """What a batch of responses adds to each fetch cycle: whether one was usable, and its keyed records."""
    usable = (F.col("http_status") == 200) & rec.parse_json_strict(F.col("body")).isNotNull()
    cycles = batch.groupBy(rec.sync_cycle(F.col("fetched_at")).alias("cycle")).agg(F.max(usable).alias("usable"))
    keyed = (projected.where(F.col("id").isNotNull())
             .groupBy(rec.sync_cycle(F.col("synced_at")).alias("cycle")).agg(F.count(F.lit(1)).alias("keyed")))
    return cycles.join(keyed, "cycle", "left")


def summarise_cycles(spark: SparkSession, cycles: DataFrame, batch_id: int, out_dir: str) -> None:
    """Add a batch to the summary table, which has one row per cycle however many batches it came in.

    Every batch writes the whole table, four rows a day, on top of what the batch before it left; so a
    replayed batch replaces its own share.
    """
    path = f"{out_dir}/sync_summaries"
    added = cycles.select("cycle", *rec.sync_summary(F.coalesce("keyed", F.lit(0)), F.col("usable"), F.col("cycle")))
    before = read_latest_before(spark, path, batch_id)
    both = added if before is None else before.unionByName(added)
    totals = both.groupBy("cycle", "timestamp").agg(
        F.max("success").alias("success"), F.sum("records_synced").alias("records_synced"))
    totals.coalesce(1).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def process_sync_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Project, reject, merge and summarise one micro-batch of landed responses."""
    table_dir = f"{out_dir}/sync_data"
    buckets = seeded_buckets(spark, table_dir)
    records = rec.api_records(batch).persist()
    try:
        projected = rec.project_sync(records).persist()
        rec.sync_rejects(records).write.mode("overwrite").parquet(f"{out_dir}/sync_rejects/batch_id={batch_id}")
        # The buckets a batch touches are at most ``buckets`` small integers.
        touched = [r[0] for r in projected.where(F.col("id").isNotNull())
                   .select(bucket_of(F.col("id"), buckets)).distinct().collect()]
        if touched:
            state = spark.read.schema(STATE).parquet(table_dir)
            part = state.where(F.col(BUCKET).isin(touched)).select(*COLUMNS, "_order")
            merged = reliable_checkpoint(merge_ordered(part, projected))
            _write_buckets(merged, table_dir, buckets)
        summarise_cycles(spark, batch_cycles(batch, projected), batch_id, out_dir)
        projected.unpersist()
    finally:
        records.unpersist()


def start_sync_stream(spark: SparkSession, source_path: str, stored: DataFrame, out_dir: str,
                      checkpoint: str | None = None, available_now: bool = True,
                      processing_time: str | None = None, max_files_per_trigger: int | None = None,
                      buckets: int | None = None):
    """Run the sync stream; ``processing_time='6 hours'`` runs it on the six-hour schedule."""
    init_state(spark, stored, f"{out_dir}/sync_data", buckets)
    source = stream_source(spark, source_path, SYNC_RESPONSES, max_files_per_trigger)
    writer = (source.writeStream
              .foreachBatch(lambda df, bid: process_sync_batch(spark, df, bid, out_dir))
              .option("checkpointLocation", checkpoint or f"{out_dir}/_checkpoint"))
    return run(writer, available_now, processing_time)


def current_sync_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sync table as the stream has left it, with the stored-table columns."""
    return spark.read.schema(STATE).parquet(f"{out_dir}/sync_data").select(*COLUMNS)


def cycle_summaries(spark: SparkSession, out_dir: str) -> DataFrame:
    """One summary row per cycle: success, records synced and the ISO time stamp."""
    latest = batch_folders(spark, f"{out_dir}/sync_summaries")[-1]
    table = spark.read.parquet(f"{out_dir}/sync_summaries/batch_id={latest}")
    return table.select("success", "records_synced", "timestamp")


def pull_and_merge(spark: SparkSession, pages: DataFrame, service: Service, stored: DataFrame, out_dir: str) -> None:
    """One run of the scheduled sync: pull the pages that have not landed, land and merge the answers.

    A run that finds nothing new changes nothing.  Answers that landed in an earlier run, which then
    failed, are merged first.  The table starts from ``stored`` in the first run.
    """
    init_state(spark, stored, f"{out_dir}/sync_data")
    landing = Landing(spark, f"{out_dir}/landed")
    merged = CommitLog(spark, f"{out_dir}/_merged")
    landing.pull(pages, service)
    pulls = landing.pulls()
    for number in range(merged.latest()[0] + 1, len(pulls) + 1):
        process_sync_batch(spark, landing.read([pulls[number - 1]]), number, out_dir)
        merged.commit(number, {"pull": pulls[number - 1]})

"""The intake stream: validate, reject, clean, stamp, store and acknowledge pushed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.text import ntz_literal
from barlake.operators import records as rec
from barlake.operators.keys import assign_ids
from barlake.sinks.tables import read_or_none
from barlake.streaming.common import batch_time, read_latest_before, run, stream_source
from barlake.tables import INTAKE_PAYLOADS, WEBHOOK_DATA

# Width of the seq blocks that partition the index of decided seqs.
SEQ_BLOCK = 1_000_000
SEEN = T.StructType([T.StructField("seq", T.LongType()), T.StructField("batch_id", T.LongType()),
                     T.StructField("seq_block", T.LongType())])


def process_intake_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Store one micro-batch of landed payloads.

    * records are distinct by ``seq``; seqs stored or rejected by earlier batches are skipped
      (looked up in an index of decided seqs partitioned by seq block);
    * accepted rows go to ``webhook_data/batch_id=<n>`` with ids above every earlier batch's ids;
    * rejects (with the reason) go to ``intake_rejects/batch_id=<n>``;
    * one receipt per stored row goes to ``intake_receipts/batch_id=<n>`` as JSON text.

    Each folder is overwritten as a whole, so replaying the batch reproduces it instead of
    adding rows.
    """
    webhook, rejects, receipts = (f"{out_dir}/{n}" for n in ("webhook_data", "intake_rejects", "intake_receipts"))
    ids_dir, seen_dir = f"{out_dir}/_batch_ids", f"{out_dir}/_seen_seq"
    distinct = rec.distinct_records(batch).persist()
    records = distinct
    try:
        lo, hi = distinct.agg(F.min("seq"), F.max("seq")).first()
        seen = read_or_none(spark, seen_dir, SEEN)
        if lo is not None and seen is not None:
            # Only seqs of earlier batches in this batch's range can repeat it.  The index is
            # partitioned by seq block, so only the blocks the range covers are listed and read.
            blocks = F.col("seq_block").between(lo // SEQ_BLOCK, hi // SEQ_BLOCK)
            earlier = seen.where(blocks & F.col("seq").between(lo, hi) & (F.col("batch_id") < batch_id))
            records = records.join(earlier.select("seq"), "seq", "left_anti")
        classified = rec.classify_intake(records).persist()
        try:
            ids = read_latest_before(spark, ids_dir, batch_id)
            base = 0 if ids is None else int(ids.first()["max_id"] or 0)
            accepted = rec.enrich_intake(rec.accepted_intake(classified), ntz_literal(batch_time()))
            stored = assign_ids(accepted.select("seq", "name", "email", "received_at", "source", "data"), base)
            stored = stored.select("id", "name", "email", "received_at", "source", "data", "seq")
            stored.write.mode("overwrite").parquet(f"{webhook}/batch_id={batch_id}")
            (classified.where(F.col("error_message").isNotNull()).select("seq", "payload", "error_message")
             .write.mode("overwrite").parquet(f"{rejects}/batch_id={batch_id}"))
            written = spark.read.parquet(f"{webhook}/batch_id={batch_id}")
            # Cumulative greatest id after this batch: the next batch reads only this one row.
            (written.agg(F.coalesce(F.max("id"), F.lit(base)).alias("max_id"))
             .write.mode("overwrite").parquet(f"{ids_dir}/batch_id={batch_id}"))
            # Every seq this batch decided (stored or rejected), indexed by block for later batches;
            # a replay appends the same rows again, which the batch filter ignores for itself.
            (classified.select("seq", F.lit(batch_id).alias("batch_id"),
                               F.floor(F.col("seq") / SEQ_BLOCK).cast("long").alias("seq_block"))
             .repartition("seq_block")  # one file per block, which has bounded size
             .write.mode("append").partitionBy("seq_block").parquet(seen_dir))
            (rec.intake_receipts(written).select(F.to_json(F.struct("success", "message", "id")).alias("value"))
             .write.mode("overwrite").text(f"{receipts}/batch_id={batch_id}"))
        finally:
            classified.unpersist()
    finally:
        distinct.unpersist()


def start_intake_stream(spark: SparkSession, source_path: str, out_dir: str, checkpoint: str | None = None,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Run the intake stream over landed payload files; output tables go below ``out_dir``."""
    source = stream_source(spark, source_path, INTAKE_PAYLOADS, max_files_per_trigger)
    writer = (source.writeStream.foreachBatch(lambda df, bid: process_intake_batch(spark, df, bid, out_dir))
              .option("checkpointLocation", checkpoint or f"{out_dir}/_checkpoint"))
    return run(writer, available_now)


def stored_intake(spark: SparkSession, out_dir: str) -> DataFrame:
    """The webhook_data rows stored so far."""
    return spark.read.parquet(f"{out_dir}/webhook_data").select(*WEBHOOK_DATA.fieldNames())

"""Sync jobs: API records, projection, rejects, the keyed upsert, run summaries and change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.operators import merge, quality
from barlake.operators import records as rec
from barlake.session import new_work_dir
from barlake.sinks import tables as sinks
from barlake.sources import api
from barlake.streaming import sync as streaming
from barlake.tables import SYNCED_RECORDS, read_table

RUN_TIME = dt.datetime(2025, 1, 2, 0, 0, 0)


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sync_responses")


def _records(spark: SparkSession, root: str) -> DataFrame:
    return rec.api_records(_responses(spark, root))


def api_source(spark: SparkSession, root: str) -> DataFrame:
    """One record per element of each usable response, in (fetched_at, response_id, position) order."""
    return (_records(spark, root).select("response_id", "position", "fetched_at", "record")
            .orderBy("fetched_at", "response_id", "position"))


def fetch_errors(spark: SparkSession, root: str) -> DataFrame:
    """Responses that yielded no records because the request failed or the body was unreadable."""
    return rec.fetch_errors(_responses(spark, root))


def sync_project(spark: SparkSession, root: str) -> DataFrame:
    """Every record reduced to id, name, value and status, stamped and tagged."""
    return rec.project_sync(_records(spark, root))


def sync_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records that cannot be keyed, with the reason."""
    return rec.sync_rejects(_records(spark, root))


def merged_sync(spark: SparkSession, root: str) -> DataFrame:
    """The stored sync table with every pulled record merged in (last record per id wins)."""
    projected = rec.project_sync(_records(spark, root))
    winners = merge.last_record_per_id(projected)
    return merge.merge_sync(read_table(spark, root, "synced_records"), winners)


def sync_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge all pulled records into the stored sync table, write it and return it as written."""
    path = f"{out_dir or new_work_dir(spark, 'sync')}/sync_data"
    merged_sync(spark, root).repartition(F.col("id")).write.mode("overwrite").parquet(path)
    return spark.read.schema(SYNCED_RECORDS).parquet(path)


def run_summaries(spark: SparkSession, root: str) -> DataFrame:
    """One row per six-hour fetch cycle: success, records with a usable id, and the cycle start."""
    responses = _responses(spark, root)
    usable = (F.col("http_status") == 200) & rec.parse_json_strict(F.col("body")).isNotNull()
    cycles = responses.groupBy(rec.sync_cycle(F.col("fetched_at")).alias("cycle")).agg(
        F.max(usable.cast("int")).alias("_ok"))
    keyed = (rec.project_sync(rec.api_records(responses)).where(F.col("id").isNotNull())
             .groupBy(rec.sync_cycle(F.col("synced_at")).alias("cycle")).agg(F.count(F.lit(1)).alias("_n")))
    j = cycles.join(keyed, "cycle", "left")
    ok = F.col("_ok") == 1
    return j.select(*rec.sync_summary(F.when(ok, F.coalesce("_n", F.lit(0))).otherwise(F.lit(0)), ok, F.col("cycle")))


def change_log(spark: SparkSession, root: str) -> DataFrame:
    """For each cycle, each pulled id as inserted, updated or unchanged against the prior state.

    The state before a cycle is the previous cycle's winner for the id, or the stored row when the
    id first appears; a window over each id's cycles finds it, so cycles need not be replayed one
    by one.
    """
    projected = rec.project_sync(_records(spark, root)).where(F.col("id").isNotNull())
    projected = projected.withColumn("cycle", rec.sync_cycle(F.col("synced_at")))
    order = F.struct("synced_at", "response_id", "position")
    per_cycle = projected.groupBy("id", "cycle").agg(
        F.max_by(F.struct("name", "value", "status"), order).alias("w"))
    w = Window.partitionBy("id").orderBy("cycle")
    per_cycle = per_cycle.withColumn("prev", F.lag("w").over(w))
    stored = read_table(spark, root, "synced_records").select(
        "id", F.struct("name", "value", "status").alias("stored"))
    j = per_cycle.join(stored, "id", "left")
    before = F.coalesce(F.col("prev"), F.col("stored"))
    same = (F.col("w.name").eqNullSafe(before["name"]) & F.col("w.value").eqNullSafe(before["value"])
            & F.col("w.status").eqNullSafe(before["status"]))
    change = (F.when(before.isNull(), F.lit("inserted")).when(same, F.lit("unchanged"))
              .otherwise(F.lit("updated")))
    return j.select(F.col("cycle").alias("cycle_start"), "id", change.alias("change"))


def sync_quality_checks(spark: SparkSession, root: str, now: dt.datetime = RUN_TIME,
                        out_dir: str | None = None) -> DataFrame:
    """Run the sync-table checks over the merged table and append them to data_quality_checks."""
    rows = quality.sync_quality_checks(sync_upsert(spark, root), now)
    path = f"{out_dir or new_work_dir(spark, 'quality')}/data_quality_checks"
    return sinks.append_with_ids(spark, rows, path)


def sync_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each pulled record and when it was valid."""
    return rec.record_versions(rec.project_sync(_records(spark, root)))


def pull_land_sync(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the scheduled sync over all pages of the API, whose answers are replayed from ``sync_responses``.

    Beside the merged table it returns, the run leaves the landed answers, the rejected records and one
    summary row per fetch cycle.
    """
    out_dir = out_dir or new_work_dir(spark, "scheduled_sync")
    recorded = _responses(spark, root)
    service = api.replay_service(recorded, {"Authorization": "Bearer replay"}, token="replay")
    streaming.pull_and_merge(spark, recorded.select("response_id", "url"), service,
                             read_table(spark, root, "synced_records"), out_dir)
    return streaming.current_sync_table(spark, out_dir)

"""Reports across the market, intake and sync flows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import records as rec
from barlake.operators.runs import audit_rows
from barlake.tables import read_table


def _by_day(rows: DataFrame, time: str, **counts: Column) -> DataFrame:
    """Sums of the given columns per calendar date of ``time``."""
    return rows.groupBy(F.to_date(time).alias("day")).agg(*[F.sum(c).alias(name) for name, c in counts.items()])


def daily_operations_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per day with anything in it: runs, intake records, pulls, synced records and bars.

    Each flow is summed by day on its own, so only a few rows per day meet in the report.
    """
    runs = read_table(spark, root, "workflow_runs")
    intake = rec.classify_intake(rec.distinct_records(read_table(spark, root, "intake_payloads")))
    responses = read_table(spark, root, "sync_responses")
    synced = rec.project_sync(rec.api_records(responses)).where(F.col("id").isNotNull())
    bars = read_table(spark, root, "bar_extracts").select("symbol", "date", "extracted_at").distinct()
    one, refused = F.lit(1), F.col("error_message").isNotNull().cast("int")
    flows = [
        _by_day(runs, "started_at", runs=one),
        _by_day(audit_rows(runs).where("status = 'failed'"), "start_time", failed_runs=one),
        _by_day(intake, "arrived_at", accepted=1 - refused, rejected=refused),
        _by_day(responses, "fetched_at", pulls=one),
        _by_day(rec.fetch_errors(responses), "fetched_at", failed_pulls=one),
        _by_day(synced, "synced_at", records_synced=one),
        _by_day(bars, "extracted_at", bars=one),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), flows)
    names = ["runs", "failed_runs", "accepted", "rejected", "pulls", "failed_pulls", "records_synced", "bars"]
    return stacked.groupBy("day").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])

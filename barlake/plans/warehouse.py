"""Rebuilding the stored tables from landed raw data after a loss."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import constants as C
from barlake.operators import indicators as ind
from barlake.operators import merge, quality
from barlake.operators import records as rec
from barlake.operators.keys import assign_ids
from barlake.operators.runs import audit_rows
from barlake.plans.market import RUN_TIME
from barlake.session import new_work_dir
from barlake.sinks.tables import PARTITION, cluster_by_month
from barlake.tables import SYNCED_RECORDS, create_tables, read_table


def _fill(spark: SparkSession, table: str, rows: DataFrame) -> int:
    """Replace what a typed table holds; the catalog checks its types and lengths.  Returns its rows."""
    rows.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    return spark.table(table).count()


def warehouse_rebuild(spark: SparkSession, root: str, now: dt.datetime = RUN_TIME, namespace: str | None = None,
                      location: str | None = None) -> DataFrame:
    """Create the typed tables in a catalog schema, fill them from landed data, and account for each record.

    Records that a table can't take are kept with their reason in ``<table>_rejected``.  Every table is
    replaced as a whole, so a second run stores nothing twice.  Returns rows stored and rejected per table.
    """
    namespace = namespace or f"rebuilt_{uuid.uuid4().hex[:8]}"
    location = location or new_work_dir(spark, "warehouse")
    tables = dict(zip(("bars", "intake", "sync", "audit", "checks"), create_tables(spark, namespace, location), strict=True))
    stored, rejected = {}, dict.fromkeys(tables, 0)

    def set_aside(name: str, rows: DataFrame) -> None:
        folder = f"{location}/{name}_rejected"
        rows.write.mode("overwrite").parquet(folder)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {tables[name]}_rejected USING parquet LOCATION '{folder}'")
        spark.catalog.refreshTable(f"{tables[name]}_rejected")
        rejected[name] = spark.table(f"{tables[name]}_rejected").count()

    bars = ind.history_indicators(read_table(spark, root, "bar_extracts"))
    too_long = F.coalesce(F.length("symbol") > C.SYMBOL_MAX_LENGTH, F.lit(False))
    loaded = {"loaded_at": F.lit(str(now)).cast("timestamp_ntz"), PARTITION: F.date_format("date", "yyyy-MM")}
    stored["bars"] = _fill(spark, tables["bars"], cluster_by_month(assign_ids(bars.where(~too_long), 0).withColumns(loaded)))
    set_aside("bars", bars.where(too_long).withColumn("reason", F.lit(f"symbol longer than {C.SYMBOL_MAX_LENGTH} characters")))

    intake = rec.classify_intake(rec.distinct_records(read_table(spark, root, "intake_payloads")))
    accepted = rec.enrich_intake(rec.accepted_intake(intake), F.col("arrived_at"))
    stored["intake"] = _fill(spark, tables["intake"], assign_ids(accepted.drop("_v", "_f_name", "_f_email"), 0))
    set_aside("intake", intake.where("error_message is not null").select("seq", "payload", "error_message"))

    pulled = rec.api_records(read_table(spark, root, "sync_responses"))
    winners = merge.last_record_per_id(rec.project_sync(pulled))
    stored["sync"] = _fill(spark, tables["sync"], merge.merge_sync(spark.createDataFrame([], SYNCED_RECORDS), winners))
    set_aside("sync", rec.sync_rejects(pulled))

    stored["audit"] = _fill(spark, tables["audit"], assign_ids(audit_rows(read_table(spark, root, "workflow_runs")), 0))
    checks = quality.bar_quality_checks(spark.table(tables["bars"]).drop(PARTITION), now)
    more = quality.sync_quality_checks(spark.table(tables["sync"]), now, start_id=checks.count())
    stored["checks"] = _fill(spark, tables["checks"], checks.unionByName(more))
    counts = [(tables[name].split(".")[1], stored[name], rejected[name]) for name in tables]
    return spark.createDataFrame(counts, "table_name string, rows_stored bigint, rows_rejected bigint")

"""The three streaming jobs run over a table folder until everything landed is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.session import new_work_dir
from barlake.streaming import bars, intake, sync
from barlake.tables import read_table, table_path


def intake_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the landed intake payloads into webhook_data; returns the stored rows."""
    out_dir = out_dir or new_work_dir(spark, "intake")
    intake.start_intake_stream(spark, table_path(root, "intake_payloads"), out_dir)
    return intake.stored_intake(spark, out_dir)


def sync_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the landed API responses into the sync table; returns the merged table."""
    out_dir = out_dir or new_work_dir(spark, "sync_stream")
    sync.start_sync_stream(spark, table_path(root, "sync_responses"), read_table(spark, root, "synced_records"),
                           out_dir)
    return sync.current_sync_table(spark, out_dir)


def bars_stream_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Stream the landed bar extractions into the stored bar table; returns the merged table."""
    out_dir = out_dir or new_work_dir(spark, "bar_stream")
    bars.start_bar_stream(spark, table_path(root, "bar_extracts"), read_table(spark, root, "market_bars"), out_dir)
    return bars.current_bar_table(spark, out_dir)

"""Schemas of the landed inputs and stored tables, and how to read them from a table folder.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``.  Reading with an
explicit schema keeps planning cheap on many files and makes type drift fail loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BAR_COLUMNS = ["date", "open", "high", "low", "close", "volume", "dividends", "stock_splits",
               "symbol", "extracted_at"]
INDICATOR_COLUMNS = ["daily_return", "volatility", "price_range", "price_range_pct", "ma_5", "ma_10"]
# The 16 columns of a transformed batch (the staging table of the bar load).
STAGING_COLUMNS = BAR_COLUMNS + INDICATOR_COLUMNS
MARKET_COLUMNS = ["id"] + STAGING_COLUMNS + ["loaded_at"]

_D, _L, _S, _TS = T.DoubleType(), T.LongType(), T.StringType(), T.TimestampNTZType()

BAR_EXTRACTS = T.StructType([
    T.StructField("date", _TS), T.StructField("open", _D), T.StructField("high", _D),
    T.StructField("low", _D), T.StructField("close", _D), T.StructField("volume", _L),
    T.StructField("dividends", _D), T.StructField("stock_splits", _D),
    T.StructField("symbol", _S), T.StructField("extracted_at", _TS),
])
STAGING = T.StructType(BAR_EXTRACTS.fields + [T.StructField(c, _D) for c in INDICATOR_COLUMNS])
MARKET_BARS = T.StructType([T.StructField("id", _L)] + STAGING.fields + [T.StructField("loaded_at", _TS)])
INTAKE_PAYLOADS = T.StructType([
    T.StructField("seq", _L), T.StructField("arrived_at", _TS), T.StructField("payload", _S),
])
SYNC_RESPONSES = T.StructType([
    T.StructField("response_id", _L), T.StructField("url", _S), T.StructField("fetched_at", _TS),
    T.StructField("http_status", T.IntegerType()), T.StructField("body", _S),
])
SYNCED_RECORDS = T.StructType([
    T.StructField("id", _S), T.StructField("name", _S), T.StructField("value", _D),
    T.StructField("status", _S), T.StructField("synced_at", _TS), T.StructField("source", _S),
])
WORKFLOW_RUNS = T.StructType([
    T.StructField("execution_id", _L), T.StructField("workflow_name", _S), T.StructField("mode", _S),
    T.StructField("status", _S), T.StructField("started_at", _TS), T.StructField("stopped_at", _TS),
    T.StructField("retry_of", _L), T.StructField("error_message", _S), T.StructField("items_out", _L),
])
BACKUP_CATALOG = T.StructType([
    T.StructField("snapshot_stamp", _S), T.StructField("table_name", _S), T.StructField("file_path", _S),
    T.StructField("row_count", _L), T.StructField("byte_size", _L), T.StructField("written_at", _TS),
    T.StructField("status", _S),
])
WEBHOOK_DATA = T.StructType([
    T.StructField("id", _L), T.StructField("name", _S), T.StructField("email", _S),
    T.StructField("received_at", _TS), T.StructField("source", _S), T.StructField("data", _S),
])
AUDIT_LOG = T.StructType([
    T.StructField("id", _L), T.StructField("pipeline_run_id", _S), T.StructField("start_time", _TS),
    T.StructField("end_time", _TS), T.StructField("status", _S), T.StructField("records_processed", _L),
    T.StructField("error_message", _S), T.StructField("duration_seconds", _D),
])
QUALITY_CHECKS = T.StructType([
    T.StructField("id", _L), T.StructField("check_time", _TS), T.StructField("check_name", _S),
    T.StructField("check_status", _S), T.StructField("records_checked", _L),
    T.StructField("issues_found", _L), T.StructField("details", _S),
])

SCHEMAS = {
    "bar_extracts": BAR_EXTRACTS,
    "market_bars": MARKET_BARS,
    "intake_payloads": INTAKE_PAYLOADS,
    "sync_responses": SYNC_RESPONSES,
    "synced_records": SYNCED_RECORDS,
    "workflow_runs": WORKFLOW_RUNS,
    "backup_catalog": BACKUP_CATALOG,
}

# DDL for the stored tables as a catalog would hold them; length limits and defaults are enforced
# by Spark on INSERT into these tables.
CREATE_TABLES_SQL = [
    """CREATE TABLE IF NOT EXISTS {ns}.market_data (
        id BIGINT, date TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE,
        volume BIGINT, dividends DOUBLE, stock_splits DOUBLE, symbol VARCHAR(10),
        extracted_at TIMESTAMP_NTZ, daily_return DOUBLE, volatility DOUBLE, price_range DOUBLE,
        price_range_pct DOUBLE, ma_5 DOUBLE, ma_10 DOUBLE,
        loaded_at TIMESTAMP_NTZ DEFAULT current_timestamp()::timestamp_ntz, bar_month STRING
    ) USING parquet PARTITIONED BY (bar_month) {location}""",
    """CREATE TABLE IF NOT EXISTS {ns}.webhook_data (
        id BIGINT, name STRING, email STRING, received_at TIMESTAMP_NTZ, source STRING, data STRING
    ) USING parquet {location}""",
    """CREATE TABLE IF NOT EXISTS {ns}.sync_data (
        id STRING, name STRING, value DOUBLE, status STRING, synced_at TIMESTAMP_NTZ, source STRING
    ) USING parquet {location}""",
    """CREATE TABLE IF NOT EXISTS {ns}.etl_audit_log (
        id BIGINT, pipeline_run_id STRING, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ,
        status VARCHAR(20), records_processed BIGINT, error_message STRING, duration_seconds DOUBLE
    ) USING parquet {location}""",
    """CREATE TABLE IF NOT EXISTS {ns}.data_quality_checks (
        id BIGINT, check_time TIMESTAMP_NTZ DEFAULT current_timestamp()::timestamp_ntz,
        check_name VARCHAR(100), check_status VARCHAR(20), records_checked BIGINT,
        issues_found BIGINT, details STRING
    ) USING parquet {location}""",
]


STORED_NAMES = ("market_data", "webhook_data", "sync_data", "etl_audit_log", "data_quality_checks")


def create_tables(spark: SparkSession, namespace: str = "market", location: str | None = None) -> list[str]:
    """Create the namespace and the typed stored tables if they are absent; returns table names.

    Their files stand below ``location``, or else where the catalog puts them.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
    for name, ddl in zip(STORED_NAMES, CREATE_TABLES_SQL, strict=True):
        spark.sql(ddl.format(ns=namespace, location=f"LOCATION '{location}/{name}'" if location else ""))
    return [f"{namespace}.{n}" for n in STORED_NAMES]


def table_path(root: str, name: str) -> str:
    """Path of one table in a table folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a table folder, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))

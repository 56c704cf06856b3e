"""Workflow-run jobs: audit log, history pruning, retry chains and run statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlake import constants as C
from barlake.operators import runs as ops
from barlake.session import new_work_dir
from barlake.sinks import tables as sinks
from barlake.tables import WORKFLOW_RUNS, read_table

PRUNE_TIME = dt.datetime(2024, 12, 31, 0, 0, 0)


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "workflow_runs")


def audit_log(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Append one etl_audit_log row per finished execution and return the appended rows."""
    path = f"{out_dir or new_work_dir(spark, 'audit')}/etl_audit_log"
    return sinks.append_with_ids(spark, ops.audit_rows(_runs(spark, root)), path)


def history_prune(spark: SparkSession, root: str, now: dt.datetime = PRUNE_TIME, max_age_hours: int = C.HISTORY_MAX_AGE_HOURS,
                  out_dir: str | None = None) -> DataFrame:
    """Rewrite the execution history without runs older than ``max_age_hours``; return it."""
    path = f"{out_dir or new_work_dir(spark, 'history')}/workflow_runs"
    ops.prune_history(_runs(spark, root), now, max_age_hours).write.mode("overwrite").parquet(path)
    return spark.read.schema(WORKFLOW_RUNS).parquet(path)


def retry_chains(spark: SparkSession, root: str) -> DataFrame:
    """Each execution's original run and the number of retry hops to reach it."""
    return ops.retry_chains(_runs(spark, root))


def run_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th-percentile run durations per workflow."""
    return ops.run_duration_quantiles(_runs(spark, root))


def run_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Executions and retries per workflow, start day and status."""
    return ops.run_outcome_counts(_runs(spark, root))


def run_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failed executions per workflow and error message, with how many were retried."""
    return ops.run_error_summary(_runs(spark, root))


def workflow_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Each workflow's unbroken series of failures, with the success that ended it."""
    return ops.incidents(_runs(spark, root))

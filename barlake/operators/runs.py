"""Workflow execution history: audit rows, pruning, retry chains and run statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake import constants as C
from barlake.functions.text import ntz_literal, seconds_between
from barlake.session import reliable_checkpoint


def audit_rows(runs: DataFrame) -> DataFrame:
    """One audit row per finished execution (status other than running or waiting), without id.

    status: 'success' with items above 0, 'empty' for a success with 0 or NULL items, else
    'failed'.  duration_seconds has fractions and is NULL while the run has no end.
    """
    done = runs.where(~F.col("status").isin("running", "waiting"))
    status = (F.when((F.col("status") == "success") & (F.col("items_out") > 0), F.lit("success"))
              .when(F.col("status") == "success", F.lit("empty"))
              .otherwise(F.lit("failed")))
    duration = seconds_between(F.col("started_at"), F.col("stopped_at"))
    return done.select(
        F.col("execution_id").cast("string").alias("pipeline_run_id"),
        F.col("started_at").alias("start_time"), F.col("stopped_at").alias("end_time"),
        status.alias("status"), F.col("items_out").alias("records_processed"),
        "error_message", duration.cast("double").alias("duration_seconds"))


def prune_history(runs: DataFrame, now: dt.datetime, max_age_hours: int = C.HISTORY_MAX_AGE_HOURS) -> DataFrame:
    """Execution history started at or after ``now`` minus ``max_age_hours``, whatever its status."""
    bound = now - dt.timedelta(hours=max_age_hours)
    return runs.where(F.col("started_at") >= ntz_literal(bound))


def run_outcome_counts(runs: DataFrame) -> DataFrame:
    """Executions and retries per workflow, start day and status."""
    return runs.groupBy("workflow_name", F.to_date("started_at").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("runs"), F.count("retry_of").alias("retries"))


def run_duration_quantiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th-percentile durations (seconds) of finished runs per workflow."""
    duration = seconds_between(F.col("started_at"), F.col("stopped_at"))
    done = runs.where(F.col("stopped_at").isNotNull()).withColumn("_d", duration.cast("double"))
    q = F.percentile_approx("_d", [0.5, 0.95], accuracy)
    return done.groupBy("workflow_name").agg(F.count(F.lit(1)).alias("runs"), q.alias("_q")).select(
        "workflow_name", "runs", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds"))


def retry_chains(runs: DataFrame) -> DataFrame:
    """Resolve every execution to the original run it retries, through any number of hops.

    Pointer jumping: each round joins every unresolved execution's pointer with the pointer's own
    pointer, doubling the hops covered, so a chain of length L resolves in about log2(L) rounds.
    A chain that ends at a NULL link or at an id absent from the table is resolved; after
    ceil(log2(n)) + 1 rounds anything unresolved lies on a cycle and gets NULL root and depth.
    Only counts reach the driver; each round is written with ``checkpoint`` and
    computed once.
    """
    ids = runs.select("execution_id").distinct()
    links = runs.select("execution_id", "retry_of").dropDuplicates(["execution_id"])
    # A link to an absent execution ends the chain at the execution itself.
    known = links.join(ids.select(F.col("execution_id").alias("retry_of"), F.lit(True).alias("_known")),
                       "retry_of", "left")
    state = known.select(
        "execution_id",
        F.when(F.col("_known").isNull(), F.col("execution_id")).otherwise(F.col("retry_of")).alias("ptr"),
        F.when(F.col("_known").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("depth"),
        F.col("_known").isNull().alias("done"))
    n = ids.count()
    max_rounds = max(1, (max(n, 1) - 1).bit_length() + 1)
    state = reliable_checkpoint(state)
    for _ in range(max_rounds):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        nxt = state.select(F.col("execution_id").alias("ptr"), F.col("ptr").alias("ptr2"),
                           F.col("depth").alias("depth2"), F.col("done").alias("done2"))
        # Resolved executions stop moving; only the open ones are joined (and shuffled) again.
        resolved = state.where(F.col("done"))
        moved = state.where(~F.col("done")).join(nxt, "ptr", "left").select(
            "execution_id", F.col("ptr2").alias("ptr"), (F.col("depth") + F.col("depth2")).alias("depth"),
            F.col("done2").alias("done"))
        state = reliable_checkpoint(resolved.unionByName(moved))
    return state.select(
        "execution_id",
        F.when(F.col("done"), F.col("ptr")).alias("root_id"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"))


def run_error_summary(runs: DataFrame) -> DataFrame:
    """Failed executions ('error' or 'crashed') per workflow and error message: how many, how many
    were retried later, and the first and last start.  Rows without a message group under NULL."""
    failed = runs.where(F.col("status").isin("error", "crashed"))
    retried = runs.where(F.col("retry_of").isNotNull()).select(F.col("retry_of").alias("execution_id")).distinct()
    flagged = failed.join(retried.withColumn("_retried", F.lit(True)), "execution_id", "left")
    return flagged.groupBy("workflow_name", "error_message").agg(
        F.count(F.lit(1)).alias("failures"), F.count("_retried").alias("retried"),
        F.min("started_at").alias("first_started"), F.max("started_at").alias("last_started"))


def incidents(runs: DataFrame) -> DataFrame:
    """Unbroken series of failures per workflow: when it began to fail, how often, and when it recovered.

    Unfinished executions are ignored; of the others all but 'success' are failures.  Failures between the
    same two successes form an incident, so each is named by the number of successes before it.  That
    number is counted by day first, which keeps a busy workflow's history out of a single task.
    """
    done = runs.where(~F.col("status").isin("running", "waiting")).select(
        "workflow_name", "execution_id", "started_at", "error_message",
        (F.col("status") == "success").alias("ok"), F.to_date("started_at").alias("day"))
    by_day = done.groupBy("workflow_name", "day").agg(F.count_if("ok").alias("_successes"))
    earlier = Window.partitionBy("workflow_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = by_day.select("workflow_name", "day", F.coalesce(F.sum("_successes").over(earlier), F.lit(0)).alias("_before"))
    order = F.struct("started_at", "execution_id")
    in_day = Window.partitionBy("workflow_name", "day").orderBy("started_at", "execution_id")
    placed = done.join(by_day, ["workflow_name", "day"]).withColumn(
        "successes", F.col("_before") + F.count_if("ok").over(in_day))
    series = placed.where(~F.col("ok")).groupBy("workflow_name", "successes").agg(
        F.min(order).alias("_first"), F.max(order).alias("_last"), F.count(F.lit(1)).alias("failures"),
        F.max_by("error_message", order).alias("last_error"))
    recoveries = placed.where("ok").select(
        "workflow_name", (F.col("successes") - 1).alias("successes"), F.col("started_at").alias("recovered_at"))
    return series.join(recoveries, ["workflow_name", "successes"], "left").select(
        "workflow_name", F.col("_first.execution_id").alias("first_execution_id"), F.col("_first.started_at").alias("began_at"),
        F.col("_last.started_at").alias("last_failed_at"), "failures", "last_error", "recovered_at")

"""Plan properties the jobs rely on at scale: pushdown, pruning, shuffle counts, no Python UDFs."""

import os
import re

import pytest

from barlake.plans import backups, history, intake, market, sync


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _exchanges(plan):
    return len(re.findall(r"Exchange (hash|range|single|round)", plan, flags=re.IGNORECASE))


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_view_predicates_reach_the_scan(spark, root):
    for job in (market.top_performers, market.daily_summary):
        plan = _formatted(job(spark, root))
        assert "GreaterThanOrEqual(date,2024-12-01T00:00)" in plan, plan
        assert "ReadSchema: struct<date:timestamp_ntz,close:double,volume:bigint,symbol:string" in plan


def test_scan_prunes_and_filters(spark, root):
    plan = _formatted(market.scan_bars(spark, root, symbols=["QVRA"]))
    assert "EqualTo(symbol,QVRA)" in plan or "In(symbol, [QVRA])" in plan, plan
    assert "LessThanOrEqual(extracted_at" in plan and "GreaterThanOrEqual(date" in plan


@pytest.mark.parametrize("job,limit", [
    (market.history_indicators, 2), (market.extraction_indicators, 1), (market.top_performers, 2),
    (history.extraction_runs, 2), (backups.backup_readiness, 1), (history.bar_restatements, 2),
    (intake.validate_required, 1), (sync.sync_project, 0),
])
def test_shuffle_counts(spark, root, job, limit):
    assert _exchanges(_plan(job(spark, root))) <= limit


@pytest.mark.parametrize("job", [market.history_indicators, market.top_performers, history.top_performers_daily,
                                 history.split_adjusted_history, intake.validate_required, sync.change_log])
def test_no_python_and_no_pair_joins(spark, root, job):
    plan = _plan(job(spark, root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


@pytest.mark.parametrize("job,partial", [
    (market.latest_bars, "partial_max_by"),
    (market.load_key_check, "partial_count"),
    (intake.resubmissions, "partial_count"),
    (history.symbol_coverage, "partial_max_by"),
    (sync.merged_sync, "partial_max_by"),
])
def test_hot_keys_are_combined_before_the_shuffle(spark, root, job, partial):
    """A key holding a large share of rows is reduced in each task before it is shuffled."""
    assert partial in _formatted(job(spark, root))


def test_a_large_month_spreads_over_several_sorted_files(spark, workdir):
    from pyspark.sql import functions as F
    from barlake.sinks.tables import PARTITION, write_market_table
    from barlake.tables import MARKET_BARS, MARKET_COLUMNS
    # A made-up month: 400 symbols with 20 bars each, all in January 2024.
    rows = spark.range(8000).select(
        F.col("id"), F.make_timestamp_ntz(F.lit(2024), F.lit(1), (F.col("id") % 20 + 1).cast("int"),
                                          F.lit(0), F.lit(0), F.lit(0)).alias("date"),
        *[F.lit(1.0).alias(c) for c in ("open", "high", "low", "close")], F.lit(10).cast("long").alias("volume"),
        F.lit(0.0).alias("dividends"), F.lit(0.0).alias("stock_splits"),
        F.format_string("S%03d", (F.col("id") / 20).cast("int")).alias("symbol"),
        F.lit(None).cast("timestamp_ntz").alias("extracted_at"),
        *[F.lit(None).cast("double").alias(c) for c in ("daily_return", "volatility", "price_range",
                                                         "price_range_pct", "ma_5", "ma_10")],
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"))
    path = os.path.join(workdir, "bars")
    # The rows are far below AQE's advisory partition size, so coalescing would merge them into
    # one task; switch it off to see the layout a large month gets.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        write_market_table(rows.select(*MARKET_COLUMNS).to(MARKET_BARS), path)
    finally:
        spark.conf.set(key, before)
    month = os.path.join(path, f"{PARTITION}=2024-01")
    files = [f for f in os.listdir(month) if f.endswith(".parquet")]
    assert len(files) > 1, "one month is written by several tasks"
    first = spark.read.parquet(os.path.join(month, sorted(files)[0])).select("symbol").collect()
    assert [r.symbol for r in first] == sorted(r.symbol for r in first), "each file is sorted by symbol"

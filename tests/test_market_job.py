"""The market job end to end: success, empty extract, bad keys and a failing snapshot."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barlake.operators import indicators as ind
from barlake.operators.keys import DuplicateKeyError
from barlake.plans import market
from barlake.sources import bars as src
from barlake.tables import read_table


def _audit(spark, out):
    return [r.asDict() for r in spark.read.parquet(f"{out}/etl_audit_log").collect()]


def test_successful_run(spark, data_root, workdir):
    root = os.path.join(data_root, "sf0.01")
    ext, table = read_table(spark, root, "bar_extracts"), market.stored_bars(spark, root, workdir)
    report = market.run_market_job(spark, ext, table, market.RUN_TIME, workdir)
    merged = table.read()
    stored = read_table(spark, root, "market_bars")
    batch = ind.transform_bars(src.bars_scan(ext, market.RUN_TIME))
    new_keys = batch.join(stored.where("symbol IS NOT NULL"), ["symbol", "date"], "left_anti").count()
    assert merged.count() == stored.count() + new_keys
    assert merged.select("id").distinct().count() == merged.count()
    assert spark.read.parquet(report["snapshot_path"]).count() == batch.count()
    assert os.path.basename(report["snapshot_path"]) == "market_data_20250102_000000"
    assert set(report["views"]) == {"market.daily_summary", "market.top_performers"}
    assert spark.table("market.stored_bars").count() == merged.count()
    audit = _audit(spark, workdir)
    assert len(audit) == 1 and audit[0]["status"] == "success" and audit[0]["records_processed"] == batch.count()
    assert report["stage_totals"]["loaded"] == batch.count()
    per_symbol = spark.read.parquet(report["stage_counts_path"])
    assert per_symbol.where("stage = 'extracted'").count() >= batch.select("symbol").distinct().count()


def test_empty_extract_writes_nothing(spark, data_root, workdir):
    root = os.path.join(data_root, "sf0.01")
    ext, table = read_table(spark, root, "bar_extracts"), market.stored_bars(spark, root, workdir)
    report = market.run_market_job(spark, ext, table, dt.datetime(2020, 1, 1), workdir)
    assert not report["loaded"] and not os.path.exists(f"{workdir}/market_data")
    assert _audit(spark, workdir)[0]["status"] == "empty"


def test_null_key_fails_before_writing(spark, data_root, workdir):
    root = os.path.join(data_root, "sf0.01")
    ext, table = read_table(spark, root, "bar_extracts"), market.stored_bars(spark, root, workdir)
    # A made-up landed bar without a symbol; the scan keeps one row per key, so NULL is the way a
    # bad key reaches the batch.
    one = ext.where("extracted_at <= '2025-01-02' AND date >= '2024-12-02'").limit(1)
    bad = ext.unionByName(one.withColumn("symbol", F.lit(None).cast("string")))
    with pytest.raises(DuplicateKeyError):
        market.run_market_job(spark, bad, table, market.RUN_TIME, workdir)
    assert not os.path.exists(f"{workdir}/market_data")
    assert _audit(spark, workdir)[0]["status"] == "failed"


def test_failed_snapshot_is_not_fatal(spark, data_root, workdir):
    root = os.path.join(data_root, "sf0.01")
    blocker = os.path.join(workdir, "not_a_folder")
    with open(blocker, "w") as fh:
        fh.write("x")
    ext, table = read_table(spark, root, "bar_extracts"), market.stored_bars(spark, root, workdir)
    report = market.run_market_job(spark, ext, table, market.RUN_TIME, f"{workdir}/run",
                                   snapshot_root=f"{blocker}/snapshots")
    assert report["snapshot_path"] is None and report["loaded"]
    assert _audit(spark, f"{workdir}/run")[0]["status"] == "success"


def test_run_warmed_from_stored_history(spark, data_root, workdir):
    root = os.path.join(data_root, "sf0.01")
    ext, table = read_table(spark, root, "bar_extracts"), market.stored_bars(spark, root, workdir)
    report = market.run_market_job(spark, ext, table, market.RUN_TIME, workdir, warm_from_stored=True)
    snap = spark.read.parquet(report["snapshot_path"])
    exact = market.rerun_with_history(spark, root)
    assert sorted(map(tuple, snap.collect()), key=repr) == sorted(map(tuple, exact.collect()), key=repr)


def test_failure_before_the_merge_leaves_one_audit_row(spark, data_root, workdir):
    root = os.path.join(data_root, "sf0.001")
    ext, table = read_table(spark, root, "bar_extracts"), market.stored_bars(spark, root, workdir)
    broken = ext.withColumn("close", F.raise_error(F.lit("unreadable bar")).cast("double"))
    with pytest.raises(Exception, match="unreadable bar"):
        market.run_market_job(spark, broken, table, market.RUN_TIME, workdir)
    assert not os.path.exists(f"{workdir}/market_data")
    assert [r["status"] for r in _audit(spark, workdir)] == ["failed"]


def test_snapshot_is_skipped_without_a_root_and_survives_a_failed_write(spark, data_root, workdir):
    root = os.path.join(data_root, "sf0.001")
    blocker = os.path.join(workdir, "not_a_folder")
    with open(blocker, "w") as fh:
        fh.write("x")
    for snapshot_root in (None, f"{blocker}/snapshots"):
        assert market.snapshot_batch(spark, root, snapshot_root=snapshot_root).count() == 0


def test_views_follow_the_current_date_and_the_next_run(spark, data_root, workdir):
    """Landed bars moved up to today, loaded in two runs."""
    root = os.path.join(data_root, "sf0.001")
    now = dt.datetime.combine(dt.date.today(), dt.time())
    days = (now - market.RUN_TIME).days
    moved = {c: F.col(c) + F.make_dt_interval(F.lit(days)) for c in ("date", "extracted_at")}
    ext = read_table(spark, root, "bar_extracts").withColumns(moved)
    symbols = sorted(r.symbol for r in src.bars_scan(ext, now).select("symbol").distinct().collect())
    table = market.stored_bars(spark, root, workdir)
    for upto in (len(symbols) // 2, len(symbols)):
        market.run_market_job(spark, ext, table, now, workdir, symbols=symbols[:upto], namespace="views_of_runs")
        shown = {r.symbol for r in spark.table("views_of_runs.top_performers").collect()}
        batch = ind.transform_bars(src.bars_scan(ext, now, symbols=symbols[:upto]))
        recent = batch.where("date >= current_date() - interval 30 days")
        assert shown == {r.symbol for r in recent.select("symbol").distinct().collect()} and len(shown) > 1

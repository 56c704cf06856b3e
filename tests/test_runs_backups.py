"""Workflow runs, audits, quality checks, approximate reports and backups."""

import datetime as dt
import json
import math
import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barlake.operators import runs as run_ops
from barlake.plans import backups, history, intake, market, runs, sync
from barlake.session import new_work_dir
from barlake.sinks.backup import BackupError, SnapshotStore
from barlake.tables import WORKFLOW_RUNS


def _run(eid, status, retry_of=None, items=None, start=(2024, 1, 1, 0, 0, 0), secs=10.5):
    started = dt.datetime(*start)
    stopped = None if status in ("running", "crashed") else started + dt.timedelta(seconds=secs)
    return (eid, "wf", "manual", status, started, stopped, retry_of, None, items)


def test_retry_chains_with_cycle_and_dangling_link(spark):
    # Made-up executions: a chain 1 <- 2 <- 3 <- 4, a link to a missing id, and a 3-cycle.
    rows = [_run(1, "success"), _run(2, "error", 1), _run(3, "error", 2), _run(4, "success", 3),
            _run(5, "error", 99), _run(6, "error", 8), _run(7, "error", 6), _run(8, "error", 7),
            _run(9, "error", 6)]
    out = {r.execution_id: (r.root_id, r.depth) for r in
           run_ops.retry_chains(spark.createDataFrame(rows, WORKFLOW_RUNS)).collect()}
    assert out == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (5, 0),
                   6: (None, None), 7: (None, None), 8: (None, None), 9: (None, None)}


def test_long_chain_resolves(spark):
    rows = [_run(1, "success")] + [_run(i, "error", i - 1) for i in range(2, 301)]
    out = {r.execution_id: (r.root_id, r.depth) for r in
           run_ops.retry_chains(spark.createDataFrame(rows, WORKFLOW_RUNS)).collect()}
    assert out[300] == (1, 299) and out[150] == (1, 149)


def test_audit_rows(spark):
    rows = [_run(1, "success", items=5), _run(2, "success", items=0), _run(3, "success"),
            _run(4, "error"), _run(5, "running"), _run(6, "waiting"), _run(7, "crashed")]
    out = {r.pipeline_run_id: r for r in run_ops.audit_rows(spark.createDataFrame(rows, WORKFLOW_RUNS)).collect()}
    assert {k: v.status for k, v in out.items()} == {"1": "success", "2": "empty", "3": "empty",
                                                      "4": "failed", "7": "failed"}
    assert out["1"].duration_seconds == 10.5 and out["7"].duration_seconds is None


def test_audit_log_ids_unique(spark, data_root, workdir):
    out = runs.audit_log(spark, os.path.join(data_root, "sf0.01"), out_dir=workdir)
    assert out.select("id").distinct().count() == out.count() > 0


def _rank_ok(values, got, q):
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_return_quantiles_within_rank_bound(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    returns = market.history_indicators(spark, root).where("daily_return IS NOT NULL").toPandas()
    for r in history.return_quantiles(spark, root).collect():
        vals = returns.loc[returns.symbol == r.symbol, "daily_return"].tolist()
        assert r.n == len(vals)
        for q, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert _rank_ok(vals, got, q), (r.symbol, q)


def test_run_duration_quantiles_within_rank_bound(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    pdf = pd.read_parquet(os.path.join(root, "workflow_runs.parquet")).dropna(subset=["stopped_at"])
    pdf["d"] = (pdf.stopped_at - pdf.started_at).dt.total_seconds()
    for r in runs.run_duration_quantiles(spark, root).collect():
        vals = pdf.loc[pdf.workflow_name == r.workflow_name, "d"].tolist()
        assert r.runs == len(vals)
        assert _rank_ok(vals, r.p50_seconds, 0.5) and _rank_ok(vals, r.p95_seconds, 0.95)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_senders_estimate(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    exact = {r.day: r.n for r in intake.validate_required(spark, root).join(
        spark.read.parquet(os.path.join(root, "intake_payloads.parquet")).dropDuplicates(["seq"]), "seq")
        .groupBy(F.to_date("arrived_at").alias("day")).agg(F.count_distinct("email").alias("n")).collect()}
    got = {r.day: r.estimated_senders for r in intake.distinct_senders_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_quality_checks(spark, data_root, workdir):
    out = {r.check_name: r for r in market.bar_quality_checks(spark, os.path.join(data_root, "sf0.01"),
                                                               out_dir=workdir).collect()}
    assert set(out) == {"incomplete_bars", "null_keys", "duplicate_keys", "symbol_too_long", "undefined_numbers"}
    pdf = pd.read_parquet(os.path.join(data_root, "sf0.01", "market_bars.parquet"))
    assert out["null_keys"].issues_found == int(pdf.symbol.isna().sum() + pdf.date.isna().sum())
    assert out["null_keys"].records_checked == len(pdf)
    assert all(json.loads(r.details) for r in out.values())
    assert len({r.id for r in out.values()}) == 5
    s = {r.check_name: r for r in sync.sync_quality_checks(spark, os.path.join(data_root, "sf0.01"),
                                                            out_dir=workdir + "/s").collect()}
    assert s["duplicate_keys"].issues_found == 0 and s["null_keys"].check_status == "passed"


def test_backup_round_trip_and_refusals(spark, data_root, workdir):
    root = os.path.join(data_root, "sf0.01")
    manifest = {r.table_name: r for r in backups.table_backup(spark, root, backup_root=workdir + "/b").collect()}
    for t in ("market_bars", "synced_records", "workflow_runs"):
        assert manifest[t].row_count == pd.read_parquet(os.path.join(root, f"{t}.parquet")).shape[0]
        assert manifest[t].byte_size > 0 and manifest[t].snapshot_stamp == "20250102_030000"
    restored = {r.table_name: r for r in backups.table_restore(spark, root, work_root=workdir + "/r").collect()}
    assert all(r.matches for r in restored.values())
    store = SnapshotStore(spark, workdir + "/b")
    with pytest.raises(BackupError):
        store.verify("20240101_000000")


def test_retention_deletes_only_expired(spark, data_root, workdir):
    root = os.path.join(data_root, "sf0.01")
    kept = backups.snapshot_retention(spark, root, store_dir=workdir + "/cat")
    stamps = {r.snapshot_stamp for r in kept.select("snapshot_stamp").distinct().collect()}
    assert len(stamps) == 7
    on_disk = {d.split("=", 1)[1] for d in os.listdir(workdir + "/cat") if d.startswith("snapshot_stamp=")}
    assert on_disk == stamps


def test_expiry_lists_snapshots_of_earlier_runs_and_removes_its_own(spark, workdir):
    table = {"t": spark.range(3)}
    newest = SnapshotStore(spark, workdir + "/b")
    for day in (1, 2):
        SnapshotStore(spark, workdir + "/b").backup(table, dt.datetime(2025, 1, day))
    for day in (3, 4):
        newest.backup(table, dt.datetime(2025, 1, day))
    expired = [p.rsplit("=", 1)[1][:8] for p in newest.expire(keep=1)]
    assert expired == ["20250103", "20250102", "20250101"]
    left = sorted(d.split("=", 1)[1][:8] for d in os.listdir(workdir + "/b") if d.startswith("snapshot="))
    assert left == ["20250101", "20250102", "20250104"]
    with pytest.raises(BackupError):
        newest.verify("20250103_000000")


def test_rotation_over_nine_nights(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    found = {(r.snapshot_stamp, r.table_name): r.row_count for r in backups.backup_rotation(spark, root).collect()}
    nights = [dt.datetime(2025, 1, 2, 3) - dt.timedelta(days=ago) for ago in range(7)]
    expected = {}
    for table, stamp in backups.STAMPS.items():
        times = pd.read_parquet(os.path.join(root, f"{table}.parquet"))[stamp]
        for night in nights:
            expected[f"{night:%Y%m%d_%H%M%S}", table] = int((times.isna() | (times <= night)).sum())
    assert found == expected


def test_incomplete_backups_displace_no_complete_one(spark):
    place = new_work_dir(spark, "backups")
    for day in (1, 2, 3, 4):
        SnapshotStore(spark, place).backup({"t": spark.range(day)}, dt.datetime(2025, 1, day))
        if day == 3:  # a run that ended before its manifest
            shutil.rmtree(f"{place.removeprefix('file:')}/manifest/snapshot=20250103_000000")
    SnapshotStore(spark, place).expire(keep=2)
    assert SnapshotStore(spark, place).stamps() == ["20250104_000000", "20250102_000000"]

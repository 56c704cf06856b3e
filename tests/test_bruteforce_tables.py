"""Sync merge, quality checks and audit rows against plain-Python versions on the tables."""

import math
import os

import pandas as pd
import pytest

import brute
from barlake.plans import market, runs, sync


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    if (a is None or (isinstance(a, float) and math.isnan(a))) and b is None:
        return a is None
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sync_merge_matches_python(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    r = pd.read_parquet(os.path.join(root, "sync_responses.parquet"))
    recs = []
    for rid, ts, st, body in zip(r.response_id, r.fetched_at, r.http_status, r.body):
        for pos, el in brute.records(body, st):
            recs.append(((pd.Timestamp(ts), int(rid), pos), el, ts))
    winners = {}
    for order, el, ts in sorted(recs, key=lambda x: x[0]):
        rid, name, value, status = brute.project(el)
        if rid is not None:
            winners[rid] = (name, value, status, pd.Timestamp(ts).to_pydatetime())
    stored = pd.read_parquet(os.path.join(root, "synced_records.parquet"))
    table = {}
    for row in stored.itertuples(index=False):
        table[row.id] = [None if pd.isna(row.name) else row.name, row.value,
                         None if pd.isna(row.status) else row.status, row.synced_at.to_pydatetime(), row.source]
    for rid, (name, value, status, ts) in winners.items():
        source = table[rid][4] if rid in table else "api"
        table[rid] = [name, value, status, ts, source]
    got = {x.id: [x.name, x.value, x.status, x.synced_at, x.source] for x in sync.merged_sync(spark, root).collect()}
    assert set(got) == set(table)
    for rid, want in table.items():
        assert all(_same(a, b) for a, b in zip(got[rid], want)), (rid, got[rid], want)

    checks = {c.check_name: c for c in sync.sync_quality_checks(spark, root, out_dir=None).collect()}
    vals = [v[1] for v in table.values()]
    assert checks["unparsed_values"].issues_found == sum(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals)
    assert checks["undefined_numbers"].issues_found == sum(isinstance(v, float) and (math.isnan(v) or math.isinf(v))
                                                           for v in vals)
    assert checks["missing_names"].issues_found == sum(v[0] in (None, "") for v in table.values())
    assert checks["null_keys"].issues_found == 0 and checks["duplicate_keys"].issues_found == 0
    assert all(c.records_checked == len(table) for c in checks.values())


def _undefined_rows(path):
    """Rows with a NaN or infinite double; read with pyarrow, which keeps NULL and NaN apart."""
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    t = pq.read_table(path)
    flag = None
    for name in t.column_names:
        col = t.column(name)
        if pa.types.is_floating(col.type):
            bad = pc.fill_null(pc.or_(pc.is_nan(col), pc.is_inf(col)), False)
            flag = bad if flag is None else pc.or_(flag, bad)
    return int(pc.sum(flag.cast(pa.int64())).as_py() or 0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bar_quality_checks_match_python(spark, data_root, scale, workdir):
    root = os.path.join(data_root, scale)
    pdf = pd.read_parquet(os.path.join(root, "market_bars.parquet"))
    keyed = pdf.dropna(subset=["symbol", "date"])
    sizes = keyed.groupby(["symbol", "date"]).size()
    want = {
        "incomplete_bars": int((pdf.close.isna() | pdf.volume.isna()).sum()),
        "null_keys": int((pdf.symbol.isna() | pdf.date.isna()).sum()),
        "duplicate_keys": int(sizes[sizes > 1].sum()),
        "symbol_too_long": int((pdf.symbol.str.len() > 10).sum()),
        "undefined_numbers": _undefined_rows(os.path.join(root, "market_bars.parquet")),
    }
    got = {c.check_name: c.issues_found for c in market.bar_quality_checks(spark, root, out_dir=workdir).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_rows_match_python(spark, data_root, scale, workdir):
    root = os.path.join(data_root, scale)
    pdf = pd.read_parquet(os.path.join(root, "workflow_runs.parquet"))
    done = pdf[~pdf.status.isin(["running", "waiting"])]
    want = {}
    for row in done.itertuples(index=False):
        if row.status == "success":
            status = "success" if (not pd.isna(row.items_out) and row.items_out > 0) else "empty"
        else:
            status = "failed"
        dur = None if pd.isna(row.stopped_at) else (row.stopped_at - row.started_at).total_seconds()
        want[str(row.execution_id)] = (status, dur)
    got = {r.pipeline_run_id: (r.status, r.duration_seconds) for r in runs.audit_log(spark, root, out_dir=workdir).collect()}
    assert set(got) == set(want)
    for k, (s, d) in want.items():
        assert got[k][0] == s and ((d is None and got[k][1] is None) or math.isclose(got[k][1], d, abs_tol=1e-6)), k

"""Sync cycles, change log and intake reports against plain-Python versions on the tables."""

import json
import math
import os

import pandas as pd
import pytest

import brute
from barlake.plans import intake, sync


def _cycle(ts):
    ts = pd.Timestamp(ts)
    return ts.normalize() + pd.Timedelta(hours=(ts.hour // 6) * 6)


def _records(root):
    r = pd.read_parquet(os.path.join(root, "sync_responses.parquet"))
    out = []
    for rid, url, ts, st, body in zip(r.response_id, r.url, r.fetched_at, r.http_status, r.body):
        for pos, el in brute.records(body, st):
            out.append((pd.Timestamp(ts), int(rid), pos, el))
    return r, sorted(out, key=lambda x: (x[0], x[1], x[2]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_api_records_and_fetch_errors(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    r, recs = _records(root)
    got = sync.api_source(spark, root).collect()
    assert [(g.response_id, g.position) for g in got] == [(x[1], x[2]) for x in recs], "record order"
    assert all(json.loads(g.record) == x[3] for g, x in zip(got, recs))
    errors = {}
    for rid, st, body in zip(r.response_id, r.http_status, r.body):
        if st != 200:
            errors[int(rid)] = "http_error"
        elif not brute.strict_json(body)[0]:
            errors[int(rid)] = "unparseable_body"
    assert {g.response_id: g.problem for g in sync.fetch_errors(spark, root).collect()} == errors


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_run_summaries(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    r, recs = _records(root)
    ok = {}
    for ts, st, body in zip(r.fetched_at, r.http_status, r.body):
        c = _cycle(ts)
        ok[c] = ok.get(c, False) or (st == 200 and brute.strict_json(body)[0])
    n = {}
    for ts, _, _, el in recs:
        if brute.project(el)[0] is not None:
            n[_cycle(ts)] = n.get(_cycle(ts), 0) + 1
    want = {c.strftime("%Y-%m-%dT%H:%M:%S.000Z"): (ok[c], n.get(c, 0) if ok[c] else 0) for c in ok}
    got = {g.timestamp: (g.success, g.records_synced) for g in sync.run_summaries(spark, root).collect()}
    assert got == want


def _eq(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_change_log_replays_cycles_in_order(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    _, recs = _records(root)
    stored = pd.read_parquet(os.path.join(root, "synced_records.parquet"))
    state = {i: (n if not pd.isna(n) else None, v, s if not pd.isna(s) else None)
             for i, n, v, s in zip(stored.id, stored.name, stored.value, stored.status)}
    cycles = {}
    for ts, _, _, el in recs:
        rid, name, value, status = brute.project(el)
        if rid is not None:
            cycles.setdefault(_cycle(ts), {})[rid] = (name, value, status)
    want = {}
    for c in sorted(cycles):
        for rid, w in cycles[c].items():
            before = state.get(rid)
            if before is None:
                change = "inserted"
            elif all(_eq(x, y) for x, y in zip(w, before)):
                change = "unchanged"
            else:
                change = "updated"
            want[(c.to_pydatetime(), rid)] = change
        state.update(cycles[c])
    got = {(g.cycle_start, g.id): g.change for g in sync.change_log(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_intake_reports(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    p = pd.read_parquet(os.path.join(root, "intake_payloads.parquet")).drop_duplicates("seq")
    outcome = {}
    fields = {}
    accepted = []
    for seq, ts, payload in zip(p.seq, p.arrived_at, p.payload):
        err, name, email = brute.classify(payload)
        key = (ts.date(), err or "accepted")
        outcome[key] = outcome.get(key, 0) + 1
        ok, v = brute.strict_json(payload)
        if ok and isinstance(v, dict):
            for k, val in v.items():
                t = ("null" if val is None else "boolean" if isinstance(val, bool) else "number"
                     if isinstance(val, (int, float)) else "string" if isinstance(val, str) else
                     "array" if isinstance(val, list) else "object")
                fields[(k, t)] = fields.get((k, t), 0) + 1
        if err is None:
            accepted.append((email, payload, ts))
    got = {(g.day, g.outcome): g.records for g in intake.daily_counts(spark, root).collect()}
    assert got == outcome
    assert {(g.field, g.json_type): g.records for g in intake.payload_fields(spark, root).collect()} == fields
    a = pd.DataFrame(accepted, columns=["email", "payload", "ts"])
    g = a.groupby("email").agg(submissions=("payload", "size"), distinct_payloads=("payload", "nunique"),
                               first_ts=("ts", "min"), last_ts=("ts", "max"))
    g = g[g.submissions >= 2]
    want = {e: (int(r.submissions), int(r.distinct_payloads), r.first_ts.to_pydatetime(), r.last_ts.to_pydatetime())
            for e, r in g.iterrows()}
    got = {x.email: (x.submissions, x.distinct_payloads, x.first_arrived, x.last_arrived)
           for x in intake.resubmissions(spark, root).collect()}
    assert got == want

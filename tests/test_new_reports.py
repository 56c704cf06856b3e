"""Versions, contacts, incidents, the trend back-test and the daily report against plain Python and SQL."""

import datetime as dt
import os
from collections import defaultdict

import brute
import pandas as pd
import pytest
from oracle import compare, duckdb_frame
from pyspark.sql import functions as F

from barlake.functions.text import iso_utc_millis
from barlake.operators import records as rec
from barlake.operators import runs as run_ops
from barlake.plans import history, intake, market, market_sql, operations, runs, runs_sql, sync, warehouse
from barlake.sources import provider
from barlake.tables import SYNC_RESPONSES, WORKFLOW_RUNS

TABLES = ["sf0.001", "odd"]


def _table(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _same(df, expected):
    assert sorted(map(repr, map(tuple, df.collect()))) == sorted(map(repr, expected))


def _pulled(root):
    """(fetch time, response, position, projected record) of every keyed record."""
    frame = _table(root, "sync_responses")
    out = []
    for response, time, status, body in zip(frame.response_id, frame.fetched_at, frame.http_status, frame.body, strict=True):
        for position, element in brute.records(body, status):
            record = brute.project(element)
            if record[0] is not None:
                out.append((time.to_pydatetime(), response, position, record))
    return sorted(out, key=lambda row: row[:3])


@pytest.mark.parametrize("tables", TABLES)
def test_sync_history(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    per_id = defaultdict(dict)
    for time, _, _, (key, *values) in _pulled(root):
        per_id[key][time] = values  # the last one of a time stays
    expected = []
    for key, pulls in per_id.items():
        versions = []
        for time, values in pulls.items():
            if not versions or repr(versions[-1][1]) != repr(values):
                versions.append((time, values))
        ends = [time for time, _ in versions[1:]] + [None]
        expected += [(key, *values, start, end) for (start, values), end in zip(versions, ends, strict=True)]
    _same(sync.sync_history(spark, root), expected)


def _accepted(root):
    frame = _table(root, "intake_payloads").drop_duplicates("seq")
    for seq, time, payload in zip(frame.seq, frame.arrived_at, frame.payload, strict=True):
        yield seq, time.to_pydatetime(), payload, *brute.classify(payload)


@pytest.mark.parametrize("tables", TABLES)
def test_contact_directory(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    people = defaultdict(list)
    for seq, time, payload, error, name, email in _accepted(root):
        if error is None and email:
            people[email].append((seq, time, brute.strict_json(payload)[1], name))
    expected = []
    for email, rows in people.items():
        rows.sort(key=lambda row: row[0])
        phone = city = None
        tags = set()
        for _, _, body, _ in rows:
            address = body.get("address")
            there = address.get("city") if isinstance(address, dict) else None
            phone = body["phone"] if isinstance(body.get("phone"), str) and body["phone"] else phone
            city = there if isinstance(there, str) and there else city
            tags |= {t for t in body.get("tags") or [] if isinstance(t, str) and t} if isinstance(body.get("tags"), list) else set()
        times = [time for _, time, _, _ in rows]
        expected.append((email, rows[-1][3], phone, city, sorted(tags), min(times), max(times)))
    _same(intake.contact_directory(spark, root), expected)


@pytest.mark.parametrize("tables", TABLES)
def test_daily_operations_report(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    names = ["runs", "failed", "accepted", "rejected", "pulls", "failed_pulls", "synced", "bars"]
    days = defaultdict(lambda: dict.fromkeys(names, 0))
    for start, status in zip(*(_table(root, "workflow_runs")[c] for c in ("started_at", "status")), strict=True):
        days[start.date()]["runs"] += 1
        days[start.date()]["failed"] += status not in ("running", "waiting", "success")
    for _, time, _, error, *_ in _accepted(root):
        days[time.date()]["rejected" if error else "accepted"] += 1
    pulls = _table(root, "sync_responses")
    for time, status, body in zip(pulls.fetched_at, pulls.http_status, pulls.body, strict=True):
        days[time.date()]["pulls"] += 1
        days[time.date()]["failed_pulls"] += status != 200 or not brute.strict_json(body)[0]
    for time, *_ in _pulled(root):
        days[time.date()]["synced"] += 1
    for time in _table(root, "bar_extracts").drop_duplicates(["symbol", "date", "extracted_at"]).extracted_at:
        days[time.date()]["bars"] += 1
    _same(operations.daily_operations_report(spark, root), [(day, *counts.values()) for day, counts in days.items()])


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_workflow_incidents(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    found = runs.workflow_incidents(spark, root)
    assert not compare(found, duckdb_frame(root, runs_sql.WORKFLOW_INCIDENTS_SQL))
    failures = run_ops.audit_rows(spark.read.parquet(f"{root}/workflow_runs.parquet")).where("status = 'failed'").count()
    assert sum(r.failures for r in found.collect()) == failures


def test_incident_over_midnight(spark):
    """Made-up runs: two failures around midnight with equal start times, a recovery, and an open failure."""
    night = dt.datetime(2024, 3, 1, 23, 59)
    made_up = [("error", night, "a"), ("crashed", night, "b"), ("running", night, None), ("error", dt.datetime(2024, 3, 2), None),
               ("success", dt.datetime(2024, 3, 3), None), ("canceled", dt.datetime(2024, 3, 4), "c")]
    rows = [(i, "sync", "trigger", status, start, None, None, error, None) for i, (status, start, error) in enumerate(made_up)]
    _same(run_ops.incidents(spark.createDataFrame(rows, WORKFLOW_RUNS)), [
        ("sync", 0, night, dt.datetime(2024, 3, 2), 3, None, dt.datetime(2024, 3, 3)),
        ("sync", 5, dt.datetime(2024, 3, 4), dt.datetime(2024, 3, 4), 1, "c", None)])


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_trend_backtest(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    assert not compare(history.trend_backtest(spark, root), duckdb_frame(root, market_sql.TREND_BACKTEST_SQL))


@pytest.mark.parametrize("tables", TABLES)
def test_market_beta(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    assert not compare(history.market_beta(spark, root), duckdb_frame(root, market_sql.MARKET_BETA_SQL))


@pytest.mark.parametrize("tables", TABLES)
def test_warehouse_rebuild_accounts_for_every_record(spark, data_root, tables, workdir):
    root = os.path.join(data_root, tables)
    name = f"rebuild_of_{tables.replace('.', '_')}"
    bars = market.history_indicators(spark, root)
    too_long = bars.where("length(symbol) > 10").count()
    expected = {
        "market_data": (bars.count() - too_long, too_long),
        "webhook_data": (intake.validate_required(spark, root).count(), intake.intake_rejects(spark, root).count()),
        "sync_data": (sync.sync_project(spark, root).where("id is not null").select("id").distinct().count(), sync.sync_rejects(spark, root).count()),
        "etl_audit_log": (runs.audit_log(spark, root).count(), 0),
        "data_quality_checks": (10, 0),
    }
    for _ in range(2):
        found = warehouse.warehouse_rebuild(spark, root, namespace=name, location=workdir).collect()
        assert {r.table_name: (r.rows_stored, r.rows_rejected) for r in found} == expected
    assert spark.sql(f"SELECT max(length(symbol)) FROM {name}.market_data").first()[0] <= 10
    assert spark.table(f"{name}.data_quality_checks").select("id").distinct().count() == 10


def test_market_backfill(spark, data_root, workdir):
    root = os.path.join(data_root, "sf0.01")
    stored = _table(root, "market_bars")
    known = set(zip(stored.symbol, stored.date, strict=True))
    candidates = {}
    for row in provider.answer_bars(spark.read.parquet(f"{root}/provider_answers.parquet")).where("error is null").collect():
        if row.close is not None and row.volume is not None and (row.symbol, row.date) not in known:
            key = row.symbol, row.date
            candidates[key] = max(candidates.get(key, (row.extracted_at, row.request_id)), (row.extracted_at, row.request_id))
    inserted = market.market_backfill(spark, root, out_dir=workdir).collect()
    assert {(r.symbol, r.date): r.extracted_at for r in inserted} == {k: v[0] for k, v in candidates.items()}
    assert len({r.id for r in inserted}) == len(inserted) and min(r.id for r in inserted) > stored.id.max()
    table = market.stored_bars(spark, root, workdir).read()
    assert table.count() == len(stored) + len(inserted)
    one = max(inserted, key=lambda r: (r.symbol, r.date))
    closes = [r.close for r in table.where(f"symbol = '{one.symbol}'").orderBy("date", "id").collect()][-5:]
    closes = [c for c in closes if c is not None and c == c]
    if one.date == table.where(f"symbol = '{one.symbol}'").agg({"date": "max"}).first()[0]:
        assert one.ma_5 == pytest.approx(sum(closes) / len(closes))
    assert market.market_backfill(spark, root, out_dir=workdir).count() == 0


def test_fetched_bars_before_a_split(spark):
    """Made-up bars of one answer around a three-for-one split."""
    bars = [(1, dt.datetime(2024, 1, d), 10.0, 10.0, 10.0, close, 7, split) for d, close, split in ((1, 10.0, 0.0), (2, 11.0, 3.0), (3, 12.0, 0.0))]
    frame = spark.createDataFrame(bars, "request_id long, date timestamp_ntz, open double, high double, low double, close double, volume long, stock_splits double")
    assert sorted((r.date.day, r.close, r.volume) for r in provider.unadjusted(frame).collect()) == [(1, 30.0, 2), (2, 11.0, 7), (3, 12.0, 7)]


def test_long_ids_keep_their_digits(spark):
    """Made-up records whose ids have more digits than a decimal."""
    long = "1234567890" * 4
    bodies = [f'[{{"id": {long}, "name": "a"}}, {{"id": {long}.5}}, {{"id": 7}}]', f'{{"id": -{long}}}']
    rows = [(i, "u", dt.datetime(2024, 1, 1), 200, body) for i, body in enumerate(bodies)]
    records = rec.api_records(spark.createDataFrame(rows, SYNC_RESPONSES))
    found = [(r.response_id, r.position, r.id) for r in rec.project_sync(records).orderBy("response_id", "position").collect()]
    assert found == [(0, 0, long), (0, 1, None), (0, 2, "7"), (1, 0, f"-{long}")]
    assert [r.reason for r in rec.sync_rejects(records).collect()] == ["invalid id"]
    assert long in records.first().record


def test_time_text_at_a_clock_change(spark):
    """A time that the session's zone skips."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Havana")
    try:
        row = spark.sql("SELECT timestamp_ntz '2024-03-10 00:00:00' AS t, timestamp_ntz '2024-03-10 00:00:00.12' AS u")
        assert tuple(row.select(iso_utc_millis(F.col("t")), iso_utc_millis(F.col("u"))).first()) == (
            "2024-03-10T00:00:00.000Z", "2024-03-10T00:00:00.120Z")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

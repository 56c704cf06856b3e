"""Keyed merges: kept columns survive, NULL overwrites, new ids continue, reruns change nothing."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barlake.operators import keys, merge
from barlake.plans import market, sync
from barlake.sinks.bar_table import BarTable
from barlake.sinks.commits import CommitConflict, CommitLog
from barlake.tables import MARKET_BARS, STAGING, SYNCED_RECORDS

NOW = dt.datetime(2025, 1, 2)
T0 = dt.datetime(2024, 1, 1)


# Stored and incoming bars below are made up for the tests.
def market_row(i, sym, d, close, dividends=0.0, ret=0.01):
    return (i, dt.datetime(2024, 1, d), 1.0, 2.0, 0.5, close, 100, dividends, 0.0, sym, T0,
            ret, 0.02, 1.5, 150.0, close, close, T0)


def batch_row(sym, d, close, dividends=9.9, ret=None):
    return (dt.datetime(2024, 1, d), 1.5, 2.5, 1.0, close, 200, dividends, 3.0, sym, dt.datetime(2024, 2, 1),
            ret, None, 1.5, 100.0, close, close)


@pytest.fixture
def target(spark):
    return spark.createDataFrame([market_row(1, "AAA", 1, 10.0, 0.5), market_row(2, "AAA", 2, 11.0),
                                  market_row(3, None, 1, 12.0), market_row(5, "BBB", 1, 13.0)], MARKET_BARS)


def test_bar_merge_rules(spark, target):
    batch = spark.createDataFrame([batch_row("AAA", 1, 20.0), batch_row("AAA", 3, 30.0)], STAGING)
    out = {(r.symbol, r.date.day): r for r in merge.merge_bars(target, batch, NOW).collect()}
    assert len(out) == 5
    m = out[("AAA", 1)]
    assert (m.id, m.close, m.daily_return, m.dividends, m.stock_splits, m.extracted_at, m.loaded_at) == \
        (1, 20.0, None, 0.5, 0.0, T0, NOW), "prices and indicators update, NULL included; the rest is kept"
    assert out[("AAA", 2)].loaded_at == T0 and out[("AAA", 2)].close == 11.0
    assert out[(None, 1)].id == 3 and out[(None, 1)].close == 12.0
    new = out[("AAA", 3)]
    assert new.id == 6 and new.dividends == 9.9 and new.loaded_at == NOW


def test_duplicate_batch_key_fails_before_writing(spark, target, workdir):
    batch = spark.createDataFrame([batch_row("AAA", 1, 20.0), batch_row("AAA", 1, 21.0)], STAGING)
    target.write.parquet(f"{workdir}/stored")
    with pytest.raises(keys.DuplicateKeyError):
        BarTable(spark, f"{workdir}/market_data", base=f"{workdir}/stored").upsert(batch, NOW)
    assert not os.path.exists(os.path.join(workdir, "market_data"))
    null_key = spark.createDataFrame([batch_row(None, 1, 20.0)], STAGING)
    with pytest.raises(keys.DuplicateKeyError):
        keys.assert_unique_keys(null_key)


def test_rerun_changes_only_loaded_at(spark, target):
    batch = spark.createDataFrame([batch_row("AAA", 1, 20.0), batch_row("AAA", 3, 30.0)], STAGING)
    once = merge.merge_bars(target, batch, NOW)
    later = dt.datetime(2025, 2, 1)
    twice = merge.merge_bars(once, batch, later)
    def strip(df):
        return sorted(tuple(r) for r in df.drop("loaded_at").collect())

    assert strip(once) == strip(twice)


def test_history_upsert_on_tables(spark, data_root, workdir):
    root = os.path.join(data_root, "sf0.01")
    stored = spark.read.parquet(os.path.join(root, "market_bars.parquet"))
    merged = market.upsert_history(spark, root, out_dir=workdir)
    new_keys = market.new_bar_ids(spark, root)
    m = stored.agg(F.max("id")).first()[0]
    assert merged.count() == stored.count() + new_keys.count()
    assert merged.select("id").distinct().count() == merged.count()
    ids = sorted(r.id for r in new_keys.collect())
    assert ids == list(range(m + 1, m + 1 + len(ids)))
    kept = merged.join(stored.select("id", F.col("dividends").alias("d0")), "id")
    assert kept.where(~F.col("dividends").eqNullSafe(F.col("d0"))).count() == 0


def test_sync_merge_rules(spark):
    target = spark.createDataFrame([("1", "a", 1.0, "active", T0, "manual"), ("2", "b", float("nan"), "x", T0, "api")],
                                   SYNCED_RECORDS)
    recs = spark.createDataFrame([
        ("1", "first", 5.0, "s", dt.datetime(2024, 5, 1), "api", 1, 0),
        ("1", "last", None, "t", dt.datetime(2024, 6, 1), "api", 1, 0),
        ("3", "new", 7.0, "active", dt.datetime(2024, 6, 1), "api", 2, 3),
    ], "id string, name string, value double, status string, synced_at timestamp_ntz, source string, "
       "response_id bigint, position int")
    out = {r.id: r for r in merge.merge_sync(target, merge.last_record_per_id(recs)).collect()}
    assert (out["1"].name, out["1"].value, out["1"].source) == ("last", None, "manual")
    assert out["3"].source == "api" and out["2"].name == "b"
    assert out["2"].value != out["2"].value, "NaN kept for untouched rows"


def test_sync_upsert_is_repeatable(spark, data_root, workdir):
    root = os.path.join(data_root, "sf0.01")
    merged = sync.sync_upsert(spark, root, out_dir=workdir)
    assert merged.select("id").distinct().count() == merged.count()
    projected = sync.sync_project(spark, root)
    again = merge.merge_sync(merged, merge.last_record_per_id(projected))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)


def test_loads_rewrite_touched_months_only(spark, data_root, workdir):
    root = os.path.join(data_root, "sf0.01")
    stored = spark.read.parquet(os.path.join(root, "market_bars.parquet"))
    table = market.stored_bars(spark, root, workdir)
    batch = market.transformed_batch(spark, root)
    table.upsert(batch, NOW)
    after = table.read()
    expected = merge.merge_bars(stored, batch, NOW)
    def keyed(df):
        return {(r.symbol, r.date): r.asDict() for r in df.collect()}
    a, e, old = keyed(after), keyed(expected), set(keyed(stored))
    assert set(a) == set(e)
    new_ids = [a[k]["id"] for k in a if k[0] is not None and k not in old]
    assert len(set(new_ids)) == len(new_ids) and min(new_ids) > stored.agg(F.max("id")).first()[0]
    for k, row in e.items():
        if k[0] is None:
            continue
        got = dict(a[k])
        for c in row:
            if c == "id" and k not in old:
                continue
            x, y = got[c], row[c]
            assert x == y or (isinstance(x, float) and x != x and y != y), (k, c, x, y)
    first = table.folders()
    assert sorted(first) == sorted({f"{r.date:%Y-%m}" for r in batch.select("date").distinct().collect()})
    one_month = batch.where("date >= '2024-12-15' AND date < '2025-01-01'")
    table.upsert(one_month, NOW)
    second = table.folders()
    assert [m for m in second if second[m] != first.get(m)] == ["2024-12"], "other months keep their files"
    assert keyed(table.read().drop("loaded_at")).keys() == set(a)
    assert table.read(["2024-12"]).count() == after.where("date >= '2024-12-01' AND date < '2025-01-01'").count()
    assert table.read(["2023-06"]).count() == stored.where("date >= '2023-06-01' AND date < '2023-07-01'").count()


def test_a_load_that_fails_before_its_commit_changes_nothing(spark, target, workdir, monkeypatch):
    table = BarTable(spark, f"{workdir}/bars")
    table.upsert(spark.createDataFrame([batch_row("AAA", 1, 20.0)], STAGING), NOW)
    before = table.folders(), table.read().collect()

    def lost(*_):
        raise OSError("lost before the commit")

    with monkeypatch.context() as broken:
        broken.setattr(CommitLog, "commit", lost)
        with pytest.raises(OSError):
            table.upsert(spark.createDataFrame([batch_row("AAA", 1, 30.0), batch_row("AAA", 2, 30.0)], STAGING), NOW)
    assert (table.folders(), table.read().collect()) == before
    table.upsert(spark.createDataFrame([batch_row("AAA", 2, 30.0)], STAGING), NOW)
    assert sorted((r.id, r.close) for r in table.read().collect()) == [(1, 20.0), (2, 30.0)]


def test_only_one_writer_commits_a_state(spark, workdir):
    log = CommitLog(spark, f"{workdir}/log")
    assert log.latest() == (0, {})
    log.commit(1, {"months": {"2024-01": "ä"}})
    with pytest.raises(CommitConflict):
        log.commit(1, {})
    assert log.latest() == (1, {"months": {"2024-01": "ä"}})

"""Broken JSON, cut-short seeds, odd dates and zero divisors.  All rows are made up for the tests."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barlake.functions.jsonval import parse_json_strict
from barlake.operators.custom import fetch_bars
from barlake.operators.records import classify_intake, sync_cycle
from barlake.streaming import bars, sync
from barlake.tables import MARKET_BARS, SYNCED_RECORDS


def test_json_text_must_be_one_whole_value(spark):
    texts = {'{"a": 1}': True, " [1, 2] ": True, "null": True, '"x"': True, '{"a": 1} xyz': False, "1,2": False,
             "1],[2": False, "{} {}": False, "": False, "{'a': 1}": False, '{"a": 1,}': False}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.text: r.ok for r in rows.select("text", parse_json_strict(F.col("text")).isNotNull().alias("ok")).collect()}
    assert found == texts


def test_filter_on_the_reason_does_not_repeat_the_parse(spark):
    rows = spark.createDataFrame([(1, '{"name": "n", "email": "e"}')], "seq long, payload string")
    plan = classify_intake(rows).where("error_message is null").select("seq")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().replace("_", "").count("parsejson") == 1


@pytest.mark.parametrize("day", ["2024-03-10", "2024-11-03"])
def test_fetch_cycles_ignore_the_session_time_zone(spark, day):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql(f"select timestamp_ntz'{day} 13:05:00' as t").select(sync_cycle(F.col("t")).cast("string").alias("c"))
        assert rows.first().c == f"{day} 12:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def test_seeds_cut_short_are_written_anew(spark, workdir):
    stored = spark.createDataFrame([_row(SYNCED_RECORDS, id=str(i), name="n", source="api") for i in range(20)], SYNCED_RECORDS)
    path = f"{workdir}/sync"
    os.makedirs(f"{path}/_temporary")
    sync.init_state(spark, stored, path, 4)
    assert spark.read.parquet(path).count() == 20
    sync.init_state(spark, stored.limit(0), path, 8)  # a finished seed stays, with its bucket count
    assert spark.read.parquet(path).count() == 20
    assert sync.seeded_buckets(spark, path) == 4

    bar = _row(MARKET_BARS, id=1, symbol="AAA", date=dt.datetime(2024, 1, 2))
    path = f"{workdir}/bars"
    os.makedirs(f"{path}/_temporary")
    bars.init_state(spark, spark.createDataFrame([bar], MARKET_BARS), path)
    assert spark.read.parquet(path).count() == 1


def test_unreadable_values_fail_their_symbol(spark):
    def provider(symbol):
        return pd.DataFrame({"date": ["2024-01-02" if symbol == "GOOD" else "soon"], "close": [1.0]})

    found = fetch_bars(spark.createDataFrame([("GOOD",), ("BAD",)], "symbol string"), provider).collect()
    assert {r.symbol: r.error is None for r in found} == {"GOOD": True, "BAD": False}

"""Extension points and the direction model."""

import datetime as dt
import json
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barlake.operators import custom as ops
from barlake.operators import model
from barlake.plans import custom
from barlake.sources import provider


def test_series_transform_matches_pandas(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = custom.series_zscore(spark, root, window=20).toPandas()
    latest = pd.read_parquet(os.path.join(root, "bar_extracts.parquet"))
    latest = latest.sort_values("extracted_at").drop_duplicates(["symbol", "date"], keep="last")
    latest["close"] = latest["close"].astype("float64")
    exp = []
    for sym, g in latest.groupby("symbol"):
        g = g.sort_values("date")
        z = ops.rolling_zscore(20)(g["close"].reset_index(drop=True))
        exp += list(zip([sym] * len(g), g["date"], z))
    want = {(s, pd.Timestamp(d)): v for s, d, v in exp}
    assert len(got) == len(want)
    for r in got.itertuples(index=False):
        e = want[(r.symbol, pd.Timestamp(r.date))]
        assert (pd.isna(e) and pd.isna(r.close_zscore)) or math.isclose(r.close_zscore, e, rel_tol=1e-9, abs_tol=1e-12)


def test_fetch_reports_failures_and_keeps_others(spark):
    def provider(symbol):
        if symbol == "BAD":
            raise RuntimeError("provider error")
        if symbol == "NONE":
            return pd.DataFrame()
        return pd.DataFrame({"date": [dt.datetime(2024, 1, 2)], "open": [1.0], "high": [2.0], "low": [0.5],
                             "close": [1.5], "volume": [10], "dividends": [0.0], "stock_splits": [0.0],
                             "extracted_at": [dt.datetime(2024, 1, 3)]})
    syms = spark.createDataFrame([("AAA",), ("BAD",), ("NONE",), ("BBB",)], "symbol string")
    out = ops.fetch_bars(syms, provider, partitions=2).collect()
    ok = {r.symbol for r in out if r.error is None}
    failed = {r.symbol: r.error for r in out if r.error is not None}
    assert ok == {"AAA", "BBB"} and set(failed) == {"BAD", "NONE"}
    assert "provider error" in failed["BAD"]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_provider_answers_match_plain_python(spark, data_root, tables):
    root = os.path.join(data_root, tables)
    answers = pd.read_parquet(os.path.join(root, "provider_answers.parquet"))
    bars, failed = {}, set()
    for row in answers.itertuples(index=False):
        try:
            assert row.http_status == 200
            listed = json.loads(row.body)["bars"]
            assert listed
            bars[row.request_id] = sorted(
                (dt.datetime.fromisoformat(b["Date"]), *(None if b[c] is None else float(b[c]) for c in ("Open", "Close", "Stock Splits")),
                 None if b["Volume"] is None else int(b["Volume"]), row.symbol, row.requested_at.to_pydatetime()) for b in listed)
        except (AssertionError, ValueError, KeyError, TypeError):
            failed.add(row.request_id)
    found = custom.fetch_provider_bars(spark, root).collect()
    assert {r.request_id for r in found if r.error is not None} == failed
    good = {}
    for r in found:
        if r.error is None:
            good.setdefault(r.request_id, []).append((r.date, r.open, r.close, r.stock_splits, r.volume, r.symbol, r.extracted_at))
    assert {i: sorted(rows, key=lambda x: x[0]) for i, rows in good.items()} == bars


def test_an_unreadable_value_fails_its_own_answer_only(spark):
    """Made-up answers of which only the first is fine."""
    bar = '{"Date": "2024-01-02", "Close": %s, "Volume": %s}'
    bodies = ['{"bars": [%s]}' % (bar % ("null", "5")), '{"bars": [%s, %s]}' % (bar % ("1.5", "5"), bar % ('"n/a"', "5")),
              '{"bars": [%s]}' % (bar % ("1.5", '"1.2M"')), '{"bars": [%s]}' % (bar % ("1", "2")).replace("-02", "-32"), '{"bars": []}', "[]", "<html>"]
    rows = [(i, "AAA", dt.datetime(2024, 1, 3), 200, body) for i, body in enumerate(bodies)]
    answers = spark.createDataFrame(rows, "request_id long, symbol string, requested_at timestamp_ntz, http_status int, body string")
    found = {r.request_id: (r.volume, r.error) for r in provider.answer_bars(answers).collect()}
    unreadable = (None, "unreadable value in a bar")
    assert found == {0: (5, None), 1: unreadable, 2: unreadable, 3: unreadable, 4: (None, "no data returned"),
                     5: (None, "answer has no list of bars"), 6: (None, "answer is not JSON")}


def test_record_digest_ignores_key_order(spark):
    recs = spark.createDataFrame([("sync", "1", '{"a":1,"b":[1,2]}'), ("sync", "2", '{ "b": [1, 2], "a": 1 }')],
                                 "feed string, record_key string, record string")
    out = ops.record_transform(recs, custom.canonical_digest, custom.DIGEST_SCHEMA).collect()
    assert out[0].content_hash == out[1].content_hash and out[0].fields == 2


def test_direction_model_held_out_accuracy(spark):
    # Made-up series whose next move follows the sign of the last return, so a model that learns
    # from the features must beat chance on later, held-out dates.
    rng = np.random.default_rng(7)
    rows = []
    for s in range(6):
        price, ret = 100.0, 0.01
        for d in range(300):
            if d % 2 == 0:
                ret = 0.01 if rng.random() < 0.5 else -0.01
            price *= 1 + ret
            rows.append((f"S{s}", dt.datetime(2023, 1, 1) + dt.timedelta(days=d), price))
    df = spark.createDataFrame(rows, "symbol string, date timestamp_ntz, close double")
    from pyspark.sql import Window
    w = Window.partitionBy("symbol").orderBy("date")
    feats_in = df.withColumns({
        "daily_return": F.col("close") / F.lag("close").over(w) - 1,
        "volatility": F.lit(0.01), "price_range_pct": F.lit(1.0),
        "ma_5": F.avg("close").over(w.rowsBetween(-4, 0)), "ma_10": F.avg("close").over(w.rowsBetween(-9, 0))})
    feats = model.direction_features(feats_in)
    fitted, cutoff = model.train_direction_model(feats)
    scored = model.score_direction(fitted, feats, cutoff).where("split = 'test' AND label IS NOT NULL")
    acc = scored.select(F.avg(((F.col("probability_up") > 0.5).cast("double") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.65, acc

"""Hand-sized bar series covering warm-up, a crossover, a tie, gaps, one bar and zero divisors.

The series are made up for the test; the expected values are computed by hand from the rules.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barlake.operators import indicators as ind
from barlake.operators import views
from barlake.tables import BAR_EXTRACTS, MARKET_BARS

NAN = float("nan")


def day(n):
    return dt.datetime(2024, 1, n)


def bar(sym, n, o, h, l, c, v):
    return (day(n), float(o), float(h), float(l), None if c is None else float(c), v, 0.0, 0.0, sym,
            dt.datetime(2024, 2, 1))


AAA = [(9, 12, 8, 10, 100), (10, 13, 9, 11, 200), (11, 14, 10, 12, 300), (12, 15, 11, 13, 400),
       (13, 16, 12, 14, 500), (14, 17, 13, 15, 600), (15, 18, 14, 16, 700), (11, 14, 10, 12, 800),
       (8, 11, 7, 9, 900), (7, 10, 6, 8, 1000), (6, 9, 5, 7, 1100), (5, 8, 4, 6, 1200)]
ROWS = ([bar("AAA", i + 1, *r) for i, r in enumerate(AAA)]
        + [bar("GAP", 1, 20, 21, 19, 20, 10), bar("GAP", 2, 20, 21, 19, None, 10),
           bar("GAP", 3, 24, 26, 23, 25, None), bar("GAP", 4, 25, 31, 24, 30, 10)]
        + [bar("ONE", 1, 5, 6, 4, 5, 1)]
        + [bar("ZER", 1, 2, 2, 0, 0, 5), bar("ZER", 2, 0, 4, 0, 4, 5), bar("ZER", 3, 4, 6, 4, 6, 5)])

# symbol, day: daily_return, volatility, price_range, price_range_pct, ma_5, ma_10, trend
EXPECTED = {
    ("AAA", 1): (None, None, 4, 44.444444, 10, 10, "Bearish"),
    ("AAA", 2): (0.1, None, 4, 40, 10.5, 10.5, "Bearish"),
    ("AAA", 3): (0.090909, 0.006428, 4, 36.363636, 11, 11, "Bearish"),
    ("AAA", 4): (0.083333, 0.008345, 4, 33.333333, 11.5, 11.5, "Bearish"),
    ("AAA", 5): (0.076923, 0.009946, 4, 30.769231, 12, 12, "Bearish"),
    ("AAA", 6): (0.071429, 0.011302, 4, 28.571429, 13, 12.5, "Bullish"),
    ("AAA", 7): (0.066667, 0.009589, 4, 26.666667, 14, 13, "Bullish"),
    ("AAA", 8): (-0.25, 0.145293, 4, 36.363636, 14, 12.875, "Bullish"),
    ("AAA", 9): (-0.25, 0.176225, 4, 50, 13.2, 12.444444, "Bullish"),
    ("AAA", 10): (-0.111111, 0.159799, 4, 57.142857, 12, 12, "Bearish"),
    ("AAA", 11): (-0.125, 0.130177, 4, 66.666667, 10.4, 11.7, "Bearish"),
    ("AAA", 12): (-0.142857, 0.068669, 4, 80, 8.4, 11.2, "Bearish"),
    ("GAP", 1): (None, None, 2, 10, 20, 20, "Bearish"),
    ("GAP", 4): (0.2, 0.132288, 7, 28, 25, 25, "Bearish"),
    ("ONE", 1): (None, None, 2, 40, 5, 5, "Bearish"),
    ("ZER", 1): (None, None, 2, 100, 0, 0, "Bearish"),
    ("ZER", 2): (None, None, 4, None, 2, 2, "Bearish"),
    ("ZER", 3): (0.5, None, 2, 50, 3.333333, 3.333333, "Bearish"),
}


def approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=1e-6)


@pytest.fixture(scope="module")
def transformed(spark):
    bars = spark.createDataFrame(ROWS, BAR_EXTRACTS)
    out = ind.transform_bars(bars).withColumn("trend", ind.trend_label(F.col("ma_5"), F.col("ma_10")))
    return {(r.symbol, r.date.day): r for r in out.collect()}


def test_edge_series(transformed):
    assert set(transformed) == set(EXPECTED), "GAP days 2 and 3 are dropped after the windows"
    for key, exp in EXPECTED.items():
        r = transformed[key]
        got = (r.daily_return, r.volatility, r.price_range, r.price_range_pct, r.ma_5, r.ma_10, r.trend)
        for g, e in zip(got[:-1], exp[:-1]):
            assert approx(g, e), (key, got, exp)
        assert got[-1] == exp[-1], key


def test_top_performers_on_edge_series(spark, transformed):
    rows = [(i,) + (r.date, r.open, r.high, r.low, r.close, r.volume, r.dividends, r.stock_splits, r.symbol,
                    r.extracted_at, r.daily_return, r.volatility, r.price_range, r.price_range_pct,
                    r.ma_5, r.ma_10, None) for i, r in enumerate(transformed.values())]
    market = spark.createDataFrame(rows, MARKET_BARS)
    got = [tuple(r) for r in views.top_performers(market, dt.date(2024, 1, 31)).collect()]
    want = [("ONE", None, None, 5, 5, 1), ("ZER", 0.5, None, 6, 0, 15), ("GAP", 0.2, 0.132288, 30, 20, 20),
            ("AAA", -0.035428, 0.072577, 16, 6, 7800)]
    assert [g[0] for g in got] == [w[0] for w in want], "NULL mean return first, then descending"
    for g, w in zip(got, want):
        assert all(approx(a, b) if isinstance(b, float) or b is None else a == b for a, b in zip(g, w)), (g, w)


def test_nan_inputs_read_as_null(spark):
    rows = [bar("NAN", 1, 1, 2, 1, 1, 1), bar("NAN", 2, NAN, 2, 1, NAN, 1), bar("NAN", 3, 1, 2, 1, 2, 1)]
    out = ind.add_indicators(spark.createDataFrame(rows, BAR_EXTRACTS)).orderBy("date").collect()
    assert out[1].close is None and out[1].open is None and out[1].price_range_pct is None
    assert approx(out[2].daily_return, 1.0), "the missing close is forward-filled"
    assert approx(out[2].ma_5, 1.5), "missing closes are skipped by the averages"


def test_indicators_share_one_exchange(spark, data_root):
    from barlake.plans import market
    plan = market.history_indicators(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    # One shuffle to consolidate extractions, one to partition by symbol for all windows.
    assert plan.count("Exchange hashpartitioning") <= 2, plan


def test_more_rows_make_more_tasks(spark, monkeypatch):
    """Tasks keep their size however much has landed."""
    monkeypatch.setattr(ind, "ROWS_PER_TASK", 2)
    rows = spark.createDataFrame(ROWS, BAR_EXTRACTS)
    assert ind.extraction_indicators(rows).rdd.getNumPartitions() == len(ROWS) // 2 + 1

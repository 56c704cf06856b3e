"""Catalog tables: creation with length limits and defaults, and lineage tagging."""

import datetime as dt

import pytest

from barlake.sources.bars import normalize_columns, tag_lineage
from barlake.tables import create_tables


def test_create_tables_enforces_limits_and_defaults(spark):
    names = create_tables(spark, "market_test")
    assert set(names) == {f"market_test.{n}" for n in
                          ("market_data", "webhook_data", "sync_data", "etl_audit_log", "data_quality_checks")}
    create_tables(spark, "market_test")  # a second run is a no-op
    spark.sql("INSERT INTO market_test.data_quality_checks (id, check_name, check_status, records_checked, "
              "issues_found, details) VALUES (1, 'null_keys', 'passed', 10, 0, '{}')")
    row = spark.table("market_test.data_quality_checks").first()
    assert row.check_time is not None, "check_time defaults to the insert time"
    spark.sql("INSERT INTO market_test.market_data (id, symbol, bar_month) VALUES (1, 'TENCHARSXX', '2024-01')")
    with pytest.raises(Exception, match="(?i)length|char"):
        spark.sql("INSERT INTO market_test.market_data (id, symbol, bar_month) VALUES (2, 'ELEVENCHARS', '2024-01')")
    assert spark.table("market_test.market_data").first().loaded_at is not None


def test_normalize_columns_and_lineage(spark):
    # A made-up provider frame with the provider's original column spellings.
    raw = spark.createDataFrame([(dt.datetime(2024, 1, 2), 1.0, 0.0)], "Date timestamp_ntz, Close double, `Stock Splits` double")
    bars = tag_lineage(normalize_columns(raw), "AAA", dt.datetime(2024, 1, 3, 4, 5, 6))
    assert bars.columns == ["date", "close", "stock_splits", "symbol", "extracted_at"]
    assert bars.first().extracted_at == dt.datetime(2024, 1, 3, 4, 5, 6)
    clash = spark.createDataFrame([(1, 2)], "`Stock Splits` int, stock_splits int")
    with pytest.raises(ValueError):
        normalize_columns(clash)


def test_command_line_lists_jobs(capsys):
    from barlake.__main__ import main
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    assert "market.top_performers" in listed and "streams.intake_stream" in listed


def test_catalog_views_follow_the_current_date(spark):
    from barlake.operators.views import publish_catalog_views
    create_tables(spark, "views_test")
    today = dt.date.today()
    # Made-up bars: one 40 days old (outside the horizon), two recent ones with a crossover.
    for i, (days_ago, close, ma5, ma10) in enumerate([(40, 1.0, 1.0, 1.0), (3, 2.0, 2.0, 1.0), (1, 3.0, 1.0, 1.0)]):
        d = today - dt.timedelta(days=days_ago)
        spark.sql(f"""INSERT INTO views_test.market_data (id, date, close, volume, symbol, daily_return, volatility,
                      ma_5, ma_10, bar_month) VALUES ({i}, TIMESTAMP_NTZ '{d} 00:00:00', {close}, 10, 'AAA', 0.01 * {i},
                      NULL, {ma5}, {ma10}, '{d:%Y-%m}')""")
    assert publish_catalog_views(spark, "views_test") == ["views_test.daily_summary", "views_test.top_performers"]
    rows = spark.table("views_test.daily_summary").collect()
    assert [r.trend for r in rows] == ["Bearish", "Bullish"] and len(rows) == 2
    top = spark.table("views_test.top_performers").first()
    assert top.symbol == "AAA" and top.total_volume == 20 and top.max_price == 3.0


def test_command_line_runs_a_job(spark, data_root, workdir):
    import os
    from barlake.__main__ import main
    out = os.path.join(workdir, "top")
    assert main(["market.top_performers", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == market_top_count(spark, os.path.join(data_root, "sf0.001"))


def market_top_count(spark, root):
    from barlake.plans import market
    return market.top_performers(spark, root).count()

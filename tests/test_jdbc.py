"""The staged JDBC load's merge statement (running it needs a database server)."""

from barlake.sinks.jdbc import merge_statement


def test_merge_statement_updates_prices_and_keeps_lineage():
    sql = merge_statement("market.market_data", "market.market_data_staging_1")
    assert sql.startswith("INSERT INTO market.market_data (date, open, high, low, close, volume, dividends, "
                          "stock_splits, symbol, extracted_at, daily_return")
    assert "FROM market.market_data_staging_1 ON CONFLICT (symbol, date) DO UPDATE SET" in sql
    for col in ("open", "close", "volume", "ma_10"):
        assert f"{col} = EXCLUDED.{col}" in sql
    for kept in ("dividends", "stock_splits", "extracted_at", "id"):
        assert f"{kept} = EXCLUDED" not in sql
    assert sql.endswith("loaded_at = CURRENT_TIMESTAMP")

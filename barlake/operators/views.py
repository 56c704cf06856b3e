"""The two analytic views over the stored bar table: daily summary and top performers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import constants as C
from barlake.functions.text import ntz_literal
from barlake.functions.numeric import finite_or_null
from barlake.operators.indicators import trend_label


def recent_rows(table: DataFrame, as_of: dt.date, days: int = C.VIEW_DAYS, date_col: str = "date") -> DataFrame:
    """Rows dated from midnight ``days`` days before ``as_of`` onward (inclusive, no upper bound).

    The bound is a literal, so the predicate reaches the Parquet scan (and month partitions).
    """
    start = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    return table.where(F.col(date_col) >= ntz_literal(start))


def daily_summary(market: DataFrame, as_of: dt.date, days: int = C.VIEW_DAYS) -> DataFrame:
    """Last ``days`` days of stored bars with their trend label, newest first, then by symbol.

    NaN and infinite stored values are returned as NULL.  No aggregation.
    """
    recent = recent_rows(market, as_of, days)
    clean = {c: finite_or_null(c) for c in ("close", "daily_return", "volatility", "ma_5", "ma_10")}
    out = recent.select(
        F.to_date("date").alias("trading_date"), "symbol", clean["close"].alias("close"), "volume",
        clean["daily_return"].alias("daily_return"), clean["volatility"].alias("volatility"),
        clean["ma_5"].alias("ma_5"), clean["ma_10"].alias("ma_10"),
        trend_label(clean["ma_5"], clean["ma_10"]).alias("trend"), F.col("date").alias("_ts"))
    return out.orderBy(F.desc("_ts"), F.asc_nulls_last("symbol")).drop("_ts")


def top_performers(market: DataFrame, as_of: dt.date, days: int = C.VIEW_DAYS) -> DataFrame:
    """Per symbol over the last ``days`` days: mean return, mean volatility, close extremes, volume.

    Undefined values (NaN, infinity) are skipped.  Sorted by mean return descending with NULLs
    first, then symbol; no row limit.
    """
    recent = recent_rows(market, as_of, days)
    agg = recent.groupBy("symbol").agg(
        F.avg(finite_or_null("daily_return")).alias("avg_return"),
        F.avg(finite_or_null("volatility")).alias("avg_volatility"),
        F.max(finite_or_null("close")).alias("max_price"),
        F.min(finite_or_null("close")).alias("min_price"),
        F.sum("volume").alias("total_volume"),
    )
    return agg.orderBy(F.desc_nulls_first("avg_return"), F.asc_nulls_last("symbol"))


def publish_views(spark: SparkSession, market: DataFrame, as_of: dt.date, days: int = C.VIEW_DAYS) -> list[str]:
    """Create or replace the ``daily_summary`` and ``top_performers`` temporary views."""
    names = []
    for name, frame in (("daily_summary", daily_summary(market, as_of, days)),
                        ("top_performers", top_performers(market, as_of, days))):
        frame.createOrReplaceTempView(name)
        names.append(name)
    return names


# Catalog views over the catalog bar table, evaluated on every read relative to the current date.
_CATALOG_VIEWS = {
    "daily_summary": """
        SELECT trading_date, symbol, close, volume, daily_return, volatility, ma_5, ma_10,
               CASE WHEN ma_5 > ma_10 THEN '{up}' ELSE '{down}' END AS trend
        FROM (
          SELECT date, CAST(date AS DATE) AS trading_date, symbol, volume,
                 CASE WHEN isnan(close) OR abs(close) = double('inf') THEN NULL ELSE close END AS close,
                 CASE WHEN isnan(daily_return) OR abs(daily_return) = double('inf') THEN NULL ELSE daily_return END
                   AS daily_return,
                 CASE WHEN isnan(volatility) OR abs(volatility) = double('inf') THEN NULL ELSE volatility END
                   AS volatility,
                 CASE WHEN isnan(ma_5) OR abs(ma_5) = double('inf') THEN NULL ELSE ma_5 END AS ma_5,
                 CASE WHEN isnan(ma_10) OR abs(ma_10) = double('inf') THEN NULL ELSE ma_10 END AS ma_10
          FROM {table}
          WHERE date >= CAST(date_sub(current_date(), {days}) AS TIMESTAMP_NTZ))
        ORDER BY date DESC, symbol ASC NULLS LAST""",
    "top_performers": """
        SELECT symbol,
               avg(CASE WHEN isnan(daily_return) OR abs(daily_return) = double('inf') THEN NULL ELSE daily_return END)
                 AS avg_return,
               avg(CASE WHEN isnan(volatility) OR abs(volatility) = double('inf') THEN NULL ELSE volatility END)
                 AS avg_volatility,
               max(CASE WHEN isnan(close) OR abs(close) = double('inf') THEN NULL ELSE close END) AS max_price,
               min(CASE WHEN isnan(close) OR abs(close) = double('inf') THEN NULL ELSE close END) AS min_price,
               sum(volume) AS total_volume
        FROM {table}
        WHERE date >= CAST(date_sub(current_date(), {days}) AS TIMESTAMP_NTZ)
        GROUP BY symbol
        ORDER BY avg_return DESC NULLS FIRST, symbol ASC NULLS LAST""",
}


def publish_catalog_views(spark: SparkSession, namespace: str = "market", table: str = "market_data",
                          days: int = C.VIEW_DAYS) -> list[str]:
    """Create or replace ``<namespace>.daily_summary`` and ``<namespace>.top_performers`` as catalog
    views over the catalog bar table; the horizon is evaluated against the current date on each
    read.  A failure is logged and does not raise, so a run is never failed by its views."""
    import logging
    names = []
    for name, body in _CATALOG_VIEWS.items():
        sql = body.format(table=f"{namespace}.{table}", days=days, up=C.TREND_UP, down=C.TREND_DOWN)
        try:
            spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {sql}")
            names.append(f"{namespace}.{name}")
        except Exception as exc:
            logging.getLogger(__name__).warning("view %s not published: %s", name, exc)
    return names

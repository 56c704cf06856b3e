"""Landed bar extractions: column normalisation, trailing-period scans and consolidation."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.text import ntz_literal
from barlake.tables import BAR_COLUMNS


def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name and turn spaces into underscores.

    Raises ``ValueError`` when two names would collide, since a silent rename would lose a column.
    """
    names = [c.lower().replace(" ", "_") for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    return df.toDF(*names) if names != df.columns else df


def tag_lineage(bars: DataFrame, symbol: str | Column, extracted_at: dt.datetime | Column) -> DataFrame:
    """Tag provider bars with the symbol they were requested for and the extraction time."""
    sym = symbol if isinstance(symbol, Column) else F.lit(symbol)
    ts = extracted_at if isinstance(extracted_at, Column) else ntz_literal(extracted_at)
    return bars.withColumns({"symbol": sym, "extracted_at": ts})


def period_start(now: dt.datetime, period: str) -> dt.date:
    """First date of a trailing period ending at ``now``: '1mo', '3mo', '1y', '5d', ...

    Month arithmetic clamps to the month's last day, as ``add_months`` does.
    """
    n = int("".join(ch for ch in period if ch.isdigit()) or 1)
    unit = period.lstrip("0123456789")
    day = now.date()
    if unit in ("d", "day", "days"):
        return day - dt.timedelta(days=n)
    if unit in ("y", "year", "years"):
        n, unit = n * 12, "mo"
    if unit in ("mo", "month", "months"):
        month_index = day.year * 12 + day.month - 1 - n
        year, month = divmod(month_index, 12)
        month += 1
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        return dt.date(year, month, min(day.day, (nxt - dt.timedelta(days=1)).day))
    raise ValueError(f"unknown period {period!r}")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (any one of tied rows).

    ``max_by`` is an aggregate, so Spark combines map-side before the shuffle; a key repeated in
    many extractions is reduced locally first.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, "_row.*").select(*df.columns)


def _newest() -> Column:
    """Orders the landed rows of a bar: by extraction, then close, then volume (undefined ones lowest)."""
    return F.struct("extracted_at", F.when(~F.isnan("close"), F.col("close")), "volume")


def latest_bars(extracts: DataFrame) -> DataFrame:
    """Consolidate landed extractions into one bar per (symbol, date), newest extraction winning.

    Of differing rows in one extraction the one with the greatest close, then volume, counts.  Symbols compare exactly. Values are returned as stored, NaN and NULL included.
    """
    return latest_per_key(normalize_columns(extracts), ["symbol", "date"], _newest())


def bars_scan(extracts: DataFrame, now: dt.datetime, period: str = "1mo",
              symbols: Iterable[str] | None = None) -> DataFrame:
    """Daily bars of a symbol list over a trailing period, as of ``now``.

    Keeps extractions made at or before ``now`` and bars dated on or after the period start (no
    upper bound), then one bar per (symbol, date) from the latest extraction.  The symbol and date
    predicates reach the Parquet scan.
    """
    bars = normalize_columns(extracts)
    start = dt.datetime.combine(period_start(now, period), dt.time())
    cond = (F.col("extracted_at") <= ntz_literal(now)) & \
           (F.col("date") >= ntz_literal(start))
    if symbols is not None:
        cond = cond & F.col("symbol").isin(list(symbols))
    return latest_per_key(bars.where(cond), ["symbol", "date"], _newest())


def union_feeds(frames: Sequence[DataFrame], schema=None) -> DataFrame:
    """Stack frames by column name, keeping duplicates; missing columns become NULL.

    Column order follows first appearance across ``frames``.  With no frame, an empty frame with
    ``schema`` is returned.
    """
    if not frames:
        if schema is None:
            raise ValueError("union_feeds needs a schema when there is no input")
        from pyspark.sql import SparkSession
        spark = SparkSession.getActiveSession()
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def bar_columns(df: DataFrame) -> DataFrame:
    """Select the ten raw bar columns, in their declared order."""
    return df.select(*BAR_COLUMNS)

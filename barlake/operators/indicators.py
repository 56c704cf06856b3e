"""Per-series technical indicators computed with window functions.

A series is the rows of one symbol (optionally one extraction), ordered by date.  Every window
below shares the same partitioning and ordering, so Spark plans one exchange and one sort for all
of them.  Series length is bounded by the trading calendar (about 252 bars a year), not by the
data volume, so a hot symbol never makes a window partition grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake import constants as C
from barlake.functions.numeric import nan_to_null, safe_ratio
from barlake.tables import BAR_COLUMNS, STAGING_COLUMNS


#: Rows that one task sorts at most, on average.
ROWS_PER_TASK = 100_000


def task_count(rows: DataFrame) -> int:
    """Tasks to deal ``rows`` out to, so that a task's memory doesn't grow with the table.

    Counts the rows; for stored tables Parquet's footers tell the number."""
    return rows.count() // ROWS_PER_TASK + 1


def price_range(high, low):
    """High minus low."""
    return high - low


def price_range_pct(rng, open_):
    """Range as a percentage of the open; NULL when the open is zero or NULL."""
    return safe_ratio(rng, open_) * 100


def trend_label(ma_5, ma_10):
    """'Bullish' when the short average is strictly above the long one; ties and NULLs are 'Bearish'."""
    return F.when(ma_5 > ma_10, F.lit(C.TREND_UP)).otherwise(F.lit(C.TREND_DOWN))


def nan_columns_to_null(df: DataFrame) -> DataFrame:
    """Read NaN as NULL in every double column, so averages and extremes skip undefined values."""
    doubles = {f.name: nan_to_null(f.name) for f in df.schema.fields
               if f.dataType.typeName() == "double"}
    return df.withColumns(doubles) if doubles else df


def add_indicators(bars: DataFrame, series_keys: Sequence[str] = ("symbol",),
                   order: Sequence[str] = ("date",), short: int = C.MA_SHORT_BARS, long: int = C.MA_LONG_BARS,
                   vol_window: int = C.VOLATILITY_BARS) -> DataFrame:
    """Add daily_return, volatility, price_range, price_range_pct, ma_5 and ma_10.

    * daily_return: last non-NULL close so far over the previous row's value, minus one; NULL on a
      series' first row and when the divisor is NULL or zero.
    * volatility: sample standard deviation of the last ``vol_window`` returns (rows), NULL with
      fewer than two.
    * ma_5 / ma_10: mean of the non-NULL closes over the last ``short`` / ``long`` rows.

    NaN is read as NULL in every double column (the output carries the NULLs).  Windows count rows, so incomplete bars still feed their
    neighbours; drop them afterwards with :func:`drop_incomplete`.
    """
    w = Window.partitionBy(*series_keys).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = nan_columns_to_null(bars).withColumn("_close", F.col("close"))
    df = df.withColumns({
        "_fclose": F.last("_close", ignorenulls=True).over(running),
        "ma_5": F.avg("_close").over(w.rowsBetween(-(short - 1), Window.currentRow)),
        "ma_10": F.avg("_close").over(w.rowsBetween(-(long - 1), Window.currentRow)),
    })
    df = df.withColumn("daily_return", safe_ratio(F.col("_fclose"), F.lag("_fclose").over(w)) - 1)
    df = df.withColumn("volatility",
                       F.stddev_samp("daily_return").over(w.rowsBetween(-(vol_window - 1), Window.currentRow)))
    rng = price_range(F.col("high"), F.col("low"))
    df = df.withColumns({
        "price_range": rng,
        "price_range_pct": price_range_pct(rng, F.col("open")),
    })
    ordered = [c for c in bars.columns] + [c for c in ("daily_return", "volatility", "price_range",
                                                         "price_range_pct", "ma_5", "ma_10")
                                           if c not in bars.columns]
    return df.select(*ordered)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop bars lacking a close (NULL or NaN) or a volume."""
    return df.where(nan_to_null("close").isNotNull() & F.col("volume").isNotNull())


def transform_bars(bars: DataFrame, series_keys: Sequence[str] = ("symbol",), order: Sequence[str] = ("date",)) -> DataFrame:
    """The batch transform: indicators per series, then the drop of incomplete bars.

    Returns the 16 staging columns.  The order matters: dropping first would change neighbours'
    values, so the drop runs after the windows.
    """
    return drop_incomplete(add_indicators(bars, series_keys, order)).select(*STAGING_COLUMNS)


def extraction_indicators(extracts: DataFrame) -> DataFrame:
    """Indicators per landed extraction, as one run of the transform would compute them.

    Exact duplicate rows count once (NaN equal to NaN); a series is one (symbol, extracted_at).  Rows of
    one date that differ all stay, ordered by their values.
    """
    from barlake.sources.bars import normalize_columns
    # One extraction of one symbol is bounded by the extraction period; partitioning by it once
    # serves both the duplicate removal and the windows, so the rows are shuffled a single time.
    bars = normalize_columns(extracts).repartition(task_count(extracts), "symbol", "extracted_at").dropDuplicates()
    return transform_bars(bars, ("symbol", "extracted_at"), BAR_COLUMNS[:8])


def history_indicators(extracts: DataFrame) -> DataFrame:
    """Indicators once over each symbol's full consolidated history (latest extraction per bar)."""
    from barlake.sources.bars import latest_bars
    return transform_bars(latest_bars(extracts), ("symbol",))


def with_stored_history(batch: DataFrame, stored: DataFrame, warmup: int = C.WARMUP_BARS) -> DataFrame:
    """Transform a batch with its symbols' latest ``warmup`` stored bars prepended as history.

    Stored bars count only if dated before the symbol's first batch date; only their date and
    market data feed the windows (NaN read as NULL), and they are never returned.  A symbol
    without stored history gets the same values as a plain batch transform.
    """
    first = batch.groupBy("symbol").agg(F.min("date").alias("_first"))
    market = ["open", "high", "low", "close", "volume"]
    prior = (nan_columns_to_null(stored.where(F.col("symbol").isNotNull()).select("symbol", "date", *market))
             .join(first, "symbol").where(F.col("date") < F.col("_first")))
    recent = Window.partitionBy("symbol").orderBy(F.desc("date"))
    prior = prior.withColumn("_rank", F.row_number().over(recent)).where(F.col("_rank") <= warmup)
    filler = [F.lit(None).cast(batch.schema[c].dataType).alias(c)
              for c in batch.columns if c not in ["symbol", "date", *market]]
    combined = (batch.withColumn("_batch", F.lit(True))
                .unionByName(prior.select("symbol", "date", *market, *filler, F.lit(False).alias("_batch"))))
    out = drop_incomplete(add_indicators(combined, ("symbol",)))
    return out.where(F.col("_batch")).select(*STAGING_COLUMNS)

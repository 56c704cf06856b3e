"""Extension points for caller-supplied Python: per-series, per-record and per-symbol fetch steps.

All three run as Arrow-batched pandas functions inside Spark tasks; Spark partitions and
shuffles the work, and the caller's function only sees one series, one batch or one symbol.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barlake.session import ship_package
from barlake.tables import BAR_EXTRACTS


def series_transform(df: DataFrame, fn: Callable[[pd.Series], pd.Series], key: str = "symbol",
                     order: str = "date", value_col: str = "close", out_col: str = "value") -> DataFrame:
    """Apply ``fn`` to each key's value series in ``order``; one output value per input row.

    A group is one symbol's consolidated series, whose length is bounded by the trading calendar.
    Returns (key, order, out_col).
    """
    ship_package(df.sparkSession)
    schema = T.StructType([df.schema[key], df.schema[order], T.StructField(out_col, T.DoubleType())])

    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort")
        values = fn(pdf[value_col].astype("float64").reset_index(drop=True))
        return pd.DataFrame({key: pdf[key].to_numpy(), order: pdf[order].to_numpy(),
                             out_col: pd.Series(values, dtype="float64").to_numpy()})

    return df.select(key, order, value_col).groupBy(key).applyInPandas(per_group, schema)


def rolling_zscore(window: int = 20) -> Callable[[pd.Series], pd.Series]:
    """How far each close is from its trailing ``window``-bar mean, in trailing standard deviations."""
    def fn(s: pd.Series) -> pd.Series:
        mean = s.rolling(window, min_periods=2).mean()
        std = s.rolling(window, min_periods=2).std()
        return (s - mean) / std.where(std != 0)
    return fn


def record_transform(records: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema) -> DataFrame:
    """Run a record-to-record step over Arrow batches of records.

    ``fn`` maps a pandas batch to a pandas batch of ``schema``; it sees one batch at a time, so
    totals over all records belong in a Spark aggregate afterwards.
    """
    ship_package(records.sparkSession)

    def batches(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            yield fn(pdf)
    return records.mapInPandas(batches, schema)


FETCH_SCHEMA = T.StructType(BAR_EXTRACTS.fields + [T.StructField("error", T.StringType())])


def fetch_bars(symbols: DataFrame, provider: Callable[[str], pd.DataFrame], partitions: int | None = None) -> DataFrame:
    """Fetch each symbol's bars with ``provider`` on its own; failures become rows with ``error``.

    ``provider(symbol)`` returns a pandas frame of bar columns (it may raise).  An unreadable date,
    price or volume fails its symbol.  Symbols are spread
    over tasks, so fetches run in parallel and one failing symbol never stops the others.
    """
    ship_package(symbols.sparkSession)
    names = [f.name for f in FETCH_SCHEMA.fields]

    def fetch(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            for sym in pdf["symbol"]:
                try:
                    bars = provider(sym)
                    if bars is None or len(bars) == 0:
                        raise LookupError("no data returned")
                    out = bars.copy()
                    out["symbol"] = sym
                    out["error"] = None
                    out = _typed(out.reindex(columns=names))
                except Exception as exc:
                    failed = pd.DataFrame({"symbol": [sym], "error": [f"{type(exc).__name__}: {exc}"]})
                    out = _typed(failed.reindex(columns=names))
                yield out

    src = symbols.select("symbol").distinct()
    if partitions:
        src = src.repartition(partitions, "symbol")
    return src.mapInPandas(fetch, FETCH_SCHEMA)


def _typed(pdf: pd.DataFrame) -> pd.DataFrame:
    """Give a provider frame the column dtypes of the fetch schema (failure rows are all-null)."""
    for f in FETCH_SCHEMA.fields:
        kind = f.dataType.typeName()
        if kind.startswith("timestamp"):
            pdf[f.name] = pd.to_datetime(pdf[f.name], errors="raise")
        elif kind == "long":
            pdf[f.name] = pd.to_numeric(pdf[f.name], errors="raise").astype("Int64")
        elif kind == "double":
            pdf[f.name] = pd.to_numeric(pdf[f.name], errors="raise").astype("float64")
        else:
            pdf[f.name] = pdf[f.name].astype("object")
    return pdf

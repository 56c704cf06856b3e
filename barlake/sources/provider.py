"""Bars from the raw answers of a market-data provider."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.jsonval import parse_json_strict
from barlake.functions.text import microseconds
from barlake.sources.bars import normalize_columns, tag_lineage
from barlake.tables import BAR_COLUMNS

#: Numbers of a bar as the provider names them, with their types.
PROVIDER_NUMBERS = {"Open": "double", "High": "double", "Low": "double", "Close": "double", "Volume": "bigint",
                    "Dividends": "double", "Stock Splits": "double"}


def _typed_bar(bar: Column) -> Column:
    """A bar's date and numbers, and whether one of them is present but unreadable."""
    date = F.try_to_date(F.try_variant_get(bar, "$.Date", "string"), "yyyy-MM-dd").cast("timestamp_ntz")
    typed, unreadable = [date.alias("Date")], date.isNull()
    for name, kind in PROVIDER_NUMBERS.items():
        given = F.try_variant_get(bar, f"$['{name}']", "string")
        value = F.try_variant_get(bar, f"$['{name}']", kind)
        typed.append(value.alias(name))
        unreadable = unreadable | (given.isNotNull() & value.isNull())
    return F.struct(*typed, unreadable.alias("unreadable"))


def answer_bars(answers: DataFrame) -> DataFrame:
    """The bars of every answer, tagged with the requested symbol and the time of the request.

    Each answer stands for itself: one that failed, can't be parsed, is empty or holds an unreadable date
    or number gives a single row with ``error`` and no bar, and takes nothing from the others.
    """
    body = F.when(F.col("http_status") == 200, parse_json_strict(F.col("body")))
    parsed = answers.select("request_id", "symbol", "requested_at", "http_status", body.alias("_answer"))
    listed = F.try_variant_get("_answer", "$.bars", "array<variant>")
    typed = parsed.withColumn("_bars", F.transform(listed, _typed_bar))
    error = (F.when(F.col("http_status") != 200, F.concat(F.lit("status "), F.col("http_status")))
             .when(F.col("_answer").isNull(), "answer is not JSON")
             .when(F.col("_bars").isNull(), "answer has no list of bars")
             .when(F.size("_bars") == 0, "no data returned")
             .when(F.exists("_bars", lambda b: b["unreadable"]), "unreadable value in a bar"))
    judged = typed.withColumn("error", error)
    bars = F.when(F.col("error").isNull(), F.col("_bars"))
    each = judged.select("request_id", "symbol", "requested_at", "error", F.explode_outer(bars).alias("_bar"))
    named = normalize_columns(each.select("*", "_bar.*"))
    tagged = tag_lineage(named, F.col("symbol"), F.col("requested_at"))
    return tagged.select("request_id", *BAR_COLUMNS, "error")


def unadjusted(bars: DataFrame) -> DataFrame:
    """Bars of an answer on the share basis of their own day.

    The provider restates earlier bars after a split; prices are multiplied, and the volume divided, by
    the splits on later dates of the same answer, whose length is bounded by the asked period.
    """
    later = Window.partitionBy("request_id").orderBy(F.desc("_time")).rangeBetween(Window.unboundedPreceding, -1)
    ratio = F.coalesce(F.product(F.when(F.col("stock_splits") > 0, F.col("stock_splits"))).over(later), F.lit(1.0))
    timed = bars.withColumn("_time", microseconds(F.col("date"))).withColumn("_ratio", ratio)
    prices = {c: F.col(c) * F.col("_ratio") for c in ("open", "high", "low", "close")}
    volume = F.floor(F.col("volume") / F.col("_ratio") + 0.5)
    return timed.withColumns(prices | {"volume": volume}).drop("_time", "_ratio")

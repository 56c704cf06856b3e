"""Data-quality checks: one result row per named rule, computed in a single pass where possible."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake import constants as C
from barlake.functions.text import ntz_literal
from barlake.operators.keys import assign_ids


def _any(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def _undefined(c: str) -> Column:
    return F.isnan(c) | (F.abs(F.col(c)) == F.lit(float("inf")))


def run_checks(table: DataFrame, rules: dict[str, Column], duplicate_keys: list[str] | None,
               descriptions: dict[str, str], now: dt.datetime, start_id: int = 0) -> DataFrame:
    """Evaluate row-level rules with one ``count_if`` each, plus a duplicate-key rule.

    The row rules share one aggregate over the table; the duplicate rule needs a keyed partial
    aggregate.  Results are unpivoted to one row per check with a JSON ``details`` text.
    """
    aggs = [F.count(F.lit(1)).alias("records_checked")] + [F.count_if(r).alias(n) for n, r in rules.items()]
    counts = table.agg(*aggs)
    names = list(rules)
    if duplicate_keys:
        non_null = _any([F.col(k).isNull() for k in duplicate_keys])
        dup = (table.where(~non_null).groupBy(*duplicate_keys).agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") > 1).agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("duplicate_keys")))
        # Both sides are one-row aggregates; stacking them and taking max avoids a keyless join.
        filler = [F.lit(None).cast("long").alias(c) for c in ["records_checked"] + names]
        both = counts.withColumn("duplicate_keys", F.lit(None).cast("long")).unionByName(
            dup.select(*filler, "duplicate_keys"))
        counts = both.agg(*[F.max(c).alias(c) for c in ["records_checked"] + names + ["duplicate_keys"]])
        names.append("duplicate_keys")
    stack = F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("issues_found"))
                                for n in names])).alias("_c")
    rows = counts.select("records_checked", stack).select(
        ntz_literal(now).alias("check_time"), "_c.check_name",
        F.when(F.col("_c.issues_found") == 0, F.lit("passed")).otherwise(F.lit("failed")).alias("check_status"),
        F.col("records_checked").cast("long").alias("records_checked"), "_c.issues_found")
    desc = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(descriptions.get(n, n)))])
    rows = rows.withColumn("details", F.to_json(F.struct(
        desc[F.col("check_name")].alias("rule"), F.col("issues_found").alias("issues"),
        F.col("records_checked").alias("checked"))))
    return assign_ids(rows, start_id).select(
        "id", "check_time", "check_name", "check_status", "records_checked", "issues_found", "details")


BAR_CHECK_DESCRIPTIONS = {
    "incomplete_bars": "close is NULL or NaN, or volume is NULL",
    "null_keys": "symbol or date is NULL",
    "duplicate_keys": "rows whose (symbol, date) occurs more than once",
    "symbol_too_long": "symbol longer than 10 characters",
    "undefined_numbers": "a double column is NaN or infinite",
}


def bar_quality_checks(market: DataFrame, now: dt.datetime, start_id: int = 0,
                       max_symbol_length: int = C.SYMBOL_MAX_LENGTH) -> DataFrame:
    """The default checks of the stored bar table."""
    doubles = [f.name for f in market.schema.fields if f.dataType.typeName() == "double"]
    rules = {
        "incomplete_bars": F.isnan("close") | F.col("close").isNull() | F.col("volume").isNull(),
        "null_keys": F.col("symbol").isNull() | F.col("date").isNull(),
        "symbol_too_long": F.length("symbol") > max_symbol_length,
        "undefined_numbers": _any([F.coalesce(_undefined(c), F.lit(False)) for c in doubles]),
    }
    return run_checks(market, rules, ["symbol", "date"], BAR_CHECK_DESCRIPTIONS, now, start_id)


SYNC_CHECK_DESCRIPTIONS = {
    "null_keys": "id is NULL",
    "duplicate_keys": "rows whose id occurs more than once",
    "unparsed_values": "value is NULL or NaN",
    "undefined_numbers": "value is NaN or infinite",
    "missing_names": "name is NULL or empty",
}


def sync_quality_checks(table: DataFrame, now: dt.datetime, start_id: int = 0) -> DataFrame:
    """The default checks of the merged sync table."""
    rules = {
        "null_keys": F.col("id").isNull(),
        "unparsed_values": F.col("value").isNull() | F.isnan("value"),
        "undefined_numbers": F.coalesce(_undefined("value"), F.lit(False)),
        "missing_names": F.col("name").isNull() | (F.col("name") == ""),
    }
    return run_checks(table, rules, ["id"], SYNC_CHECK_DESCRIPTIONS, now, start_id)

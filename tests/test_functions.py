"""Column functions: time parsing and stamps, falsy defaults, JSON field overrides."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from barlake.functions.jsonval import default_when_falsy, json_kind, override_fields, parse_json_strict
from barlake.functions.text import compact_stamp, iso_utc_millis, normalize_email, parse_bar_time, trading_date
from barlake.functions.numeric import finite_or_null, nan_to_null


def test_time_parsing_and_stamps(spark):
    df = spark.createDataFrame([("2024-03-05 00:00:00",)], "t string")
    row = df.select(parse_bar_time(F.col("t")).alias("ts")).select(
        "ts", trading_date(F.col("ts")).alias("d"), iso_utc_millis(F.col("ts")).alias("iso"),
        compact_stamp(F.col("ts")).alias("stamp")).first()
    assert row.ts == dt.datetime(2024, 3, 5) and row.d == dt.date(2024, 3, 5)
    assert row.iso == "2024-03-05T00:00:00.000Z" and row.stamp == "20240305_000000"
    with pytest.raises(Exception):
        spark.createDataFrame([("not a date",)], "t string").select(parse_bar_time(F.col("t"))).collect()


def test_status_default_and_overrides(spark):
    # Made-up records covering each falsy and truthy status form.
    texts = ['{}', '{"status":null}', '{"status":""}', '{"status":0}', '{"status":false}',
             '{"status":"0"}', '{"status":" "}', '{"status":"paused"}', '{"status":[]}', '{"status":2}']
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("v", parse_json_strict(F.col("t")))
    df = df.withColumn("s", F.try_variant_get("v", "$.status", "variant"))
    df = df.withColumn("k", json_kind(F.col("s")))
    got = [r.out for r in df.select(default_when_falsy(F.col("s"), F.col("k"), "active").alias("out")).collect()]
    assert got == ["active"] * 5 + ["0", " ", "paused", "[]", "2"]
    over = spark.createDataFrame([('{"a":1,"email":"X","nested":{"b":[1,2]}}',)], "p string").select(
        override_fields(F.from_json("p", "map<string,variant>"), {"email": F.lit("x@y"), "processed": F.lit(True)}).alias("o")).first().o
    assert json.loads(over) == {"a": 1, "email": "x@y", "nested": {"b": [1, 2]}, "processed": True}


def test_undefined_numbers_and_email(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (1.5,), (None,)], "x double")
    rows = df.select(nan_to_null("x").alias("a"), finite_or_null("x").alias("b")).collect()
    assert [r.a for r in rows][1:] == [float("inf"), 1.5, None] and rows[0].a is None
    assert [r.b for r in rows] == [None, None, 1.5, None]
    e = spark.createDataFrame([("\u3000 Ada@Example.COM\u00a0\ufeff",)], "e string").select(normalize_email(F.col("e"))).first()[0]
    assert e == "ada@example.com"

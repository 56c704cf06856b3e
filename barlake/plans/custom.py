"""Jobs built on the extension points: provider fetches, series and record steps, the model."""

from __future__ import annotations

import hashlib
import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.jsonval import parse_json_strict
from barlake.operators import custom as ops
from barlake.operators import indicators as ind
from barlake.operators import model
from barlake.operators import records as rec
from barlake.sources import bars as src
from barlake.sources import provider
from barlake.tables import read_table, table_path

def fetch_provider_bars(spark: SparkSession, root: str) -> DataFrame:
    """The bars of every request to the provider; a failed request is one row with an ``error``."""
    return provider.answer_bars(spark.read.parquet(table_path(root, "provider_answers")))


def series_zscore(spark: SparkSession, root: str, window: int = 20) -> DataFrame:
    """Rolling z-score of each symbol's close over its consolidated history, per bar."""
    latest = ind.nan_columns_to_null(src.latest_bars(read_table(spark, root, "bar_extracts")))
    return ops.series_transform(latest, ops.rolling_zscore(window), out_col="close_zscore")


DIGEST_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("record_key", T.StringType()),
    T.StructField("fields", T.IntegerType()), T.StructField("content_hash", T.StringType()),
])


def canonical_digest(pdf: pd.DataFrame) -> pd.DataFrame:
    """Record step: the number of top-level fields and a hash of the canonical JSON form.

    Two records with the same content in a different key order or spacing get the same hash,
    which is what change detection across pulls needs.
    """
    fields, hashes = [], []
    for text in pdf["record"]:
        try:
            value = json.loads(text)
        except (TypeError, ValueError):
            value = None
        canon = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        fields.append(len(value) if isinstance(value, dict) else None)
        hashes.append(hashlib.sha256(canon.encode("utf-8")).hexdigest())
    return pd.DataFrame({"feed": pdf["feed"], "record_key": pdf["record_key"],
                         "fields": pd.array(fields, dtype="Int32"), "content_hash": hashes})


def record_digest(spark: SparkSession, root: str) -> DataFrame:
    """Run the canonical-digest step over intake payloads and pulled sync records."""
    payloads = rec.distinct_records(read_table(spark, root, "intake_payloads"))
    intake = payloads.where(parse_json_strict(F.col("payload")).isNotNull()).select(
        F.lit("intake").alias("feed"), F.col("seq").cast("string").alias("record_key"),
        F.col("payload").alias("record"))
    pulled = rec.api_records(read_table(spark, root, "sync_responses")).select(
        F.lit("sync").alias("feed"), F.concat_ws(":", "response_id", "position").alias("record_key"), "record")
    return ops.record_transform(intake.unionByName(pulled), canonical_digest, DIGEST_SCHEMA)


def next_day_direction(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each bar's next close rises, from a model trained on earlier dates."""
    feats = model.direction_features(ind.history_indicators(read_table(spark, root, "bar_extracts"))).persist()
    fitted, cutoff = model.train_direction_model(feats)
    return model.score_direction(fitted, feats, cutoff)

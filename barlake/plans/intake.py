"""Intake jobs: validation, rejects, receipts and reports over pushed JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.jsonval import is_object, json_type_name, object_fields, parse_json_strict
from barlake.operators import records as rec
from barlake.operators.keys import assign_ids
from barlake.tables import read_table


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "intake_payloads")


def validate_required(spark: SparkSession, root: str) -> DataFrame:
    """Accepted intake records with their cleaned email."""
    return rec.validate_required(_payloads(spark, root))


def intake_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected intake records with the reason."""
    return rec.intake_rejects(_payloads(spark, root))


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    return rec.classify_intake(rec.distinct_records(_payloads(spark, root)))


def intake_receipts(spark: SparkSession, root: str) -> DataFrame:
    """One receipt per stored record when the landed payloads are stored as one batch."""
    accepted = rec.accepted_intake(_outcomes(spark, root)).select("seq")
    return rec.intake_receipts(assign_ids(accepted, 0))


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per arrival day and outcome ('accepted' or the reject reason)."""
    out = _outcomes(spark, root).select(
        F.to_date("arrived_at").alias("day"),
        F.coalesce("error_message", F.lit("accepted")).alias("outcome"))
    return out.groupBy("day", "outcome").agg(F.count(F.lit(1)).alias("records"))


def _accepted_with_arrival(spark: SparkSession, root: str) -> DataFrame:
    return rec.accepted_intake(_outcomes(spark, root)).select("seq", "email", "payload", "arrived_at")


def resubmissions(spark: SparkSession, root: str) -> DataFrame:
    """Senders accepted more than once, with submissions, distinct bodies and arrival span."""
    a = _accepted_with_arrival(spark, root)
    g = a.groupBy("email").agg(
        F.count(F.lit(1)).alias("submissions"), F.count_distinct("payload").alias("distinct_payloads"),
        F.min("arrived_at").alias("first_arrived"), F.max("arrived_at").alias("last_arrived"))
    return g.where(F.col("submissions") >= 2)


def distinct_senders_approx(spark: SparkSession, root: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct sender emails per arrival day.

    A mergeable HLL sketch per day: exact while a day's set is small (the sketch keeps the hashed
    values themselves), and within about 1% relative error beyond.  Sketches combine map-side,
    so one very frequent sender costs nothing extra.
    """
    a = _accepted_with_arrival(spark, root).withColumn("day", F.to_date("arrived_at"))
    # The sketch skips empty strings; a fixed prefix keeps values distinct and counts "" as one.
    sketch = F.hll_sketch_agg(F.concat(F.lit("@"), F.col("email")), lg_config_k)
    return a.groupBy("day").agg(F.hll_sketch_estimate(sketch).cast("double").alias("estimated_senders"))


def payload_fields(spark: SparkSession, root: str) -> DataFrame:
    """Top-level fields of valid JSON-object payloads, with their JSON types and record counts."""
    recs = rec.distinct_records(_payloads(spark, root)).withColumn("_v", parse_json_strict(F.col("payload")))
    objects = recs.where(is_object(F.col("_v")))
    fields = objects.select(F.explode(object_fields(F.col("_v"))).alias("field", "value"))
    return (fields.groupBy("field", json_type_name(F.col("value")).alias("json_type"))
            .agg(F.count(F.lit(1)).alias("records")))


def contact_directory(spark: SparkSession, root: str) -> DataFrame:
    """The current contact behind every email, for a customer system."""
    return rec.contacts(_payloads(spark, root))

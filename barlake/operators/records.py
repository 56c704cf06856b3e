"""Validation, cleaning and projection of schemaless JSON records (intake and sync feeds)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake import constants as C
from barlake.functions.jsonval import (
    default_when_falsy, is_integer_kind, is_number_kind, is_object, is_truthy, json_text, object_fields,
    override_fields, parse_json_strict, with_fields,
)
from barlake.functions.numeric import leading_number_token, number_from_token
from barlake.functions.text import iso_utc_millis, normalize_email

MALFORMED = C.MALFORMED_JSON
MISSING_REQUIRED = C.MISSING_REQUIRED
EMAIL_NOT_STRING = C.EMAIL_NOT_STRING


def distinct_records(payloads: DataFrame, key: str = "seq") -> DataFrame:
    """One record per arrival key; replayed landings of a key are copies, so any one is kept."""
    return payloads.dropDuplicates([key])


def classify_intake(payloads: DataFrame) -> DataFrame:
    """Validate intake payloads; adds ``_v`` (parsed payload), ``error_message`` (NULL if accepted).

    Checks, in order: the payload is a JSON object without repeated keys ('Malformed JSON');
    name and email are truthy ('Missing required fields: name, email'); the email is a string
    ('email is not a string').  Truthiness follows JavaScript: missing, null, "", 0 and false are
    falsy.  Checks run before any cleaning, so an all-blank email passes.
    """
    df = payloads.withColumn("_v", parse_json_strict(F.col("payload")))
    df = with_fields(df.withColumn("_obj", is_object(F.col("_v"))), "_v", ["name", "email"])
    name, name_k = F.col("_f_name"), F.col("_f_name_k")
    email, email_k = F.col("_f_email"), F.col("_f_email_k")
    reason = (F.when(~F.col("_obj"), F.lit(MALFORMED))
              .when(~is_truthy(name, name_k) | ~is_truthy(email, email_k), F.lit(MISSING_REQUIRED))
              .when(email_k != "STRING", F.lit(EMAIL_NOT_STRING)))
    # A generated column keeps filters on it above the parse, which so runs once per row.
    return df.select("*", F.inline(F.array(F.struct(reason.alias("error_message")))))


def accepted_intake(classified: DataFrame) -> DataFrame:
    """Accepted records with name (JSON text when not a string) and the cleaned email."""
    return (classified.where(F.col("error_message").isNull())
            .withColumns({"name": json_text(F.col("_f_name"), F.col("_f_name_k")),
                          "email": normalize_email(F.variant_get(F.col("_f_email"), "$", "string"))}))


def validate_required(payloads: DataFrame) -> DataFrame:
    """seq, name and cleaned email of every accepted intake record (one per distinct seq)."""
    return accepted_intake(classify_intake(distinct_records(payloads))).select("seq", "name", "email")


def intake_rejects(payloads: DataFrame) -> DataFrame:
    """seq, the payload exactly as landed and the reason, for every rejected intake record."""
    return (classify_intake(distinct_records(payloads)).where(F.col("error_message").isNotNull())
            .select("seq", "payload", "error_message"))


def enrich_intake(accepted: DataFrame, received_at: Column) -> DataFrame:
    """Stamp accepted records for storage: received_at, source 'webhook' and the enriched payload.

    ``data`` is the payload object with the cleaned email, received_at as ISO-8601 UTC text with
    milliseconds, source 'webhook' and processed true; the sender's other fields are kept and
    the sender's values of these four fields are overridden.
    """
    data = override_fields(object_fields(F.col("_v")), {
        "email": F.col("email"), "received_at": iso_utc_millis(received_at),
        "source": F.lit(C.INTAKE_SOURCE), "processed": F.lit(True)})
    return accepted.withColumns({
        "received_at": received_at.cast("timestamp_ntz"),
        "source": F.lit(C.INTAKE_SOURCE),
        "data": data,
    })


def intake_receipts(stored: DataFrame) -> DataFrame:
    """One receipt per stored intake row: success, the fixed message and the new id."""
    return stored.select(F.lit(True).alias("success"), F.lit(C.RECEIPT_MESSAGE).alias("message"), "id")


# ---- sync feed ---------------------------------------------------------------------------------

def api_records(responses: DataFrame) -> DataFrame:
    """One record per element of each landed API response (status 200, valid JSON).

    An array yields one record per element with its position from 0; any other JSON value yields
    one record at position 0.  Columns: response_id, position, fetched_at, record (JSON text) and, for
    later steps, ``_e`` (the element as VARIANT) and ``_own`` (its own text, where its body has long numbers).
    """
    v = parse_json_strict(F.col("body"))
    ok = responses.where(F.col("http_status") == 200).withColumn("_v", v).where(F.col("_v").isNotNull())
    arr = F.try_variant_get(F.col("_v"), "$", "array<variant>")
    elements = F.when(arr.isNotNull(), arr).otherwise(F.array(F.col("_v")))
    # A VARIANT holds 38 digits; where a body has longer numbers, the records' own text is kept.
    own = F.when(arr.isNotNull(), F.from_json("body", "array<string>")).otherwise(F.array("body"))
    ok = ok.withColumn("_texts", F.when(F.col("body").rlike(r"\d{39}"), own))  # once per body, not per record
    exploded = ok.select("response_id", "fetched_at", "_texts", F.posexplode(elements).alias("position", "_e"))
    own = F.col("_texts")[F.col("position")]
    return exploded.select("response_id", F.col("position").cast("int").alias("position"), "fetched_at",
                           F.coalesce(own, F.to_json("_e")).alias("record"), "_e", own.alias("_own"))


def fetch_errors(responses: DataFrame) -> DataFrame:
    """Responses that yielded no records: a non-200 status, or a 200 body that does not parse."""
    problem = (F.when(F.col("http_status") != 200, F.lit("http_error"))
               .when(parse_json_strict(F.col("body")).isNull(), F.lit("unparseable_body")))
    return (responses.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("response_id", "url", "fetched_at", "http_status", "problem"))


SYNC_FIELDS = ["id", "name", "value", "status"]


def _typed_records(records: DataFrame) -> DataFrame:
    return with_fields(records.withColumn("_obj", is_object(F.col("_e"))), "_e", SYNC_FIELDS)


def _long_integer(kind: Column) -> Column:
    """Whether a record's id is an integer of more digits than a VARIANT holds."""
    return (kind == "DOUBLE") & F.get_json_object("_own", "$.id").rlike(r"^-?\d{39,}$")


def project_sync(records: DataFrame) -> DataFrame:
    """Reduce each record to id, name, value and status, stamped with the fetch time and 'api'.

    id: a JSON integer as decimal text, a JSON string as is, else NULL.  value: a JSON number as
    is, a string read leniently (longest leading number), else NULL.  A falsy status (missing,
    null, "", 0, false) becomes 'active'.  Other fields are dropped.
    """
    df = _typed_records(records)
    obj = F.col("_obj")
    idv, id_k = F.col("_f_id"), F.col("_f_id_k")
    value, value_k = F.col("_f_value"), F.col("_f_value_k")
    df = df.withColumn("_token", F.when(obj & (value_k == "STRING"),
                                        leading_number_token(F.variant_get(value, "$", "string"))))
    name, name_k = F.col("_f_name"), F.col("_f_name_k")
    status, status_k = F.col("_f_status"), F.col("_f_status_k")
    return df.select(
        "response_id", "position",
        F.when(obj & is_integer_kind(id_k), F.try_variant_get(idv, "$", "decimal(38,0)").cast("string"))
         .when(obj & _long_integer(id_k), F.get_json_object("_own", "$.id"))
         .when(obj & (id_k == "STRING"), F.variant_get(idv, "$", "string")).alias("id"),
        F.when(name_k.isin("MISSING", "VOID"), F.lit(None).cast("string"))
         .otherwise(json_text(name, name_k)).alias("name"),
        F.when(obj & is_number_kind(value_k), F.try_variant_get(value, "$", "double"))
         .otherwise(number_from_token(F.col("_token"))).alias("value"),
        default_when_falsy(status, status_k, C.DEFAULT_STATUS).alias("status"),
        F.col("fetched_at").alias("synced_at"),
        F.lit(C.SYNC_SOURCE).alias("source"),
    )


def sync_rejects(records: DataFrame) -> DataFrame:
    """Records that cannot be keyed, with the first matching reason.

    'not an object', 'missing id' (absent or null) or 'invalid id' (neither integer nor string).
    """
    df = with_fields(records.withColumn("_obj", is_object(F.col("_e"))), "_e", ["id"])
    id_k = F.col("_f_id_k")
    reason = (F.when(~F.col("_obj"), F.lit("not an object"))
              .when(id_k.isin("MISSING", "VOID"), F.lit("missing id"))
              .when(~is_integer_kind(id_k) & ~_long_integer(id_k) & (id_k != "STRING"), F.lit("invalid id")))
    return (df.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("response_id", "position", "record", "reason"))


def sync_summary(records_synced: Column, success: Column, cycle_start: Column) -> list[Column]:
    """The summary columns of one sync run: success, records_synced and the ISO time stamp."""
    return [success.alias("success"), records_synced.cast("long").alias("records_synced"),
            iso_utc_millis(cycle_start).alias("timestamp")]


def sync_cycle(ts: Column, hours: int = C.SYNC_INTERVAL_HOURS) -> Column:
    """Start of the fetch cycle: the time truncated to a multiple of ``hours`` within its day."""
    zoneless = ts.cast("timestamp_ntz")
    day = zoneless.cast("date").cast("timestamp_ntz")
    return day + F.make_dt_interval(hours=(F.floor(F.hour(zoneless) / hours) * hours).cast("int"))


def record_versions(projected: DataFrame) -> DataFrame:
    """Every version of each synced record with its period of validity.

    Of several records of one id at the same time the last counts.  A version lasts while name, value and
    status stay the same (NULL equals NULL) and ends where the next begins; the latest has no end.  A
    window holds one record per pull of an id, so repeats within a pull don't crowd it.
    """
    values = F.struct("name", "value", "status")
    pulled = (projected.where(F.col("id").isNotNull()).groupBy("id", "synced_at")
              .agg(F.max_by(values, F.struct("response_id", "position")).alias("_values")))
    history = Window.partitionBy("id").orderBy("synced_at")
    before = F.lag("_values").over(history)
    changed = pulled.withColumn("_new", before.isNull() | ~before.eqNullSafe(F.col("_values"))).where("_new")
    return changed.select("id", "_values.*", F.col("synced_at").alias("valid_from"),
                          F.lead("synced_at").over(history).alias("valid_to"))


def contacts(payloads: DataFrame) -> DataFrame:
    """One contact per cleaned email from all accepted intake records; blank emails are left out.

    Name, phone and city come from the latest record that has a usable one (a non-empty string), so
    later gaps never erase them; tags are the distinct non-empty strings of all records.
    """
    accepted = accepted_intake(classify_intake(distinct_records(payloads))).where(F.col("email") != "")
    parts = with_fields(accepted.select("seq", "arrived_at", "email", "name", "_v"), "_v", ["phone", "address", "tags"])
    city = F.when(is_object(F.col("_f_address")), F.try_variant_get("_f_address", "$.city", "variant"))
    tags = F.try_variant_get("_f_tags", "$", "array<variant>")
    each = parts.withColumn("_city", city).withColumn("_tag", F.explode_outer(tags))

    def usable(value: str) -> Column:
        text = F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
        return F.when(text != "", text)

    typed = each.select("email", "seq", "arrived_at", "name", usable("_f_phone").alias("phone"),
                        usable("_city").alias("city"), usable("_tag").alias("tag"))

    def latest(column: str) -> Column:
        return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("seq"))).alias(column)

    return typed.groupBy("email").agg(
        F.max_by("name", "seq").alias("name"), latest("phone"), latest("city"),
        F.sort_array(F.collect_set("tag")).alias("tags"),
        F.min("arrived_at").alias("first_arrived"), F.max("arrived_at").alias("last_arrived"))

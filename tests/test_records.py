"""Intake and sync record rules against plain-Python versions, on real tables and made-up rows."""

import math
import os

import pandas as pd
import pytest

import brute
from barlake.operators import records as rec
from barlake.plans import intake, sync


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_intake_outcomes_match_python(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    p = pd.read_parquet(os.path.join(root, "intake_payloads.parquet")).drop_duplicates("seq")
    want = {int(s): brute.classify(x) for s, x in zip(p.seq, p.payload)}
    acc = {r.seq: (r.name, r.email) for r in intake.validate_required(spark, root).collect()}
    rej = {r.seq: r.error_message for r in intake.intake_rejects(spark, root).collect()}
    assert set(acc) | set(rej) == set(want) and not set(acc) & set(rej)
    for seq, (err, name, email) in want.items():
        if err is None:
            assert acc[seq] == (name, email), seq
        else:
            assert rej[seq] == err, seq


# Made-up payloads for the test, one per rule.
EDGE_PAYLOADS = [
    (1, '{"name":"Ada","email":"\\t Ada@Example.COM\\n"}', None, "ada@example.com"),
    (2, '{"name":"Ada","email":"   "}', None, ""),
    (3, '{"name":"0","email":"not-an-address"}', None, "not-an-address"),
    (4, '{"name":"Ada","email":"a@example.com","source":"x","tags":[1]}', None, "a@example.com"),
    (5, '{"email":"a@example.com"}', brute.MISSING, None),
    (6, '{"name":null,"email":"a@example.com"}', brute.MISSING, None),
    (7, '{"name":"","email":"a@example.com"}', brute.MISSING, None),
    (8, '{"name":0,"email":"a@example.com"}', brute.MISSING, None),
    (9, '{"name":false,"email":"a@example.com"}', brute.MISSING, None),
    (10, '{"name":"Ada","email":5}', brute.NOT_STRING, None),
    (11, '{"name":', brute.MALFORMED, None),
    (12, '{"name":"Ada","name":"Bob","email":"a@example.com"}', brute.MALFORMED, None),
    (13, '[]', brute.MALFORMED, None),
    (14, '', brute.MALFORMED, None),
    (15, '{"name":"Ada","email":"\\ufeff\\u3000Ada@Example.com\\u00a0"}', None, "ada@example.com"),
    (16, '{"name":[],"email":{}}', brute.NOT_STRING, None),
    (17, '{"name":{"first":"Ada"},"email":"x@y"}', None, "x@y"),
]


def test_intake_edge_payloads(spark):
    import datetime as dt
    rows = [(s, dt.datetime(2024, 3, 1), p) for s, p, _, _ in EDGE_PAYLOADS]
    df = spark.createDataFrame(rows, "seq bigint, arrived_at timestamp_ntz, payload string")
    classified = {r.seq: r for r in rec.classify_intake(df).collect()}
    accepted = {r.seq: r for r in rec.accepted_intake(rec.classify_intake(df)).collect()}
    for seq, payload, err, email in EDGE_PAYLOADS:
        assert classified[seq].error_message == err, (seq, payload)
        if err is None:
            assert accepted[seq].email == email, (seq, payload)
    assert accepted[17].name == '{"first":"Ada"}'


def test_enriched_payload_overrides_sender_fields(spark):
    import datetime as dt
    import json
    df = spark.createDataFrame([(1, dt.datetime(2024, 3, 1), '{"name":"Ada","email":" A@B.C ","source":"x",'
                                 '"processed":false,"tags":[1]}')],
                               "seq bigint, arrived_at timestamp_ntz, payload string")
    from pyspark.sql import functions as F
    out = rec.enrich_intake(rec.accepted_intake(rec.classify_intake(df)),
                            F.lit(dt.datetime(2024, 3, 2, 1, 2, 3, 456000))).first()
    data = json.loads(out.data)
    assert data == {"name": "Ada", "email": "a@b.c", "source": "webhook", "processed": True, "tags": [1],
                    "received_at": "2024-03-02T01:02:03.456Z"}
    assert out.source == "webhook"


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b) or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sync_projection_matches_python(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    r = pd.read_parquet(os.path.join(root, "sync_responses.parquet"))
    want, wrej = {}, {}
    for rid, body, st in zip(r.response_id, r.body, r.http_status):
        for pos, el in brute.records(body, st):
            want[(int(rid), pos)] = brute.project(el)
            reason = brute.reject_reason(el)
            if reason:
                wrej[(int(rid), pos)] = reason
    got = {(x.response_id, x.position): (x.id, x.name, x.value, x.status)
           for x in sync.sync_project(spark, root).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert all(_same(a, b) for a, b in zip(got[k], v)), (k, got[k], v)
    assert {(x.response_id, x.position): x.reason for x in sync.sync_rejects(spark, root).collect()} == wrej


def test_lenient_numbers(spark):
    from pyspark.sql import functions as F
    from barlake.functions.numeric import lenient_number
    cases = {"12.5kg": 12.5, " 3e2x": 300.0, ".5": 0.5, "5.": 5.0, "1e": 1.0, "1,234": 1.0, "0x1F": 0.0,
             "-Infinity": -math.inf, "1e999": math.inf, "inf": None, "abc": None, "$5": None, "": None,
             "  42": 42.0}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", lenient_number(F.col("t")).alias("v")).collect()}
    assert got == cases

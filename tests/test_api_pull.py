"""Pulling pages through the API data source (file: URLs stand in for HTTP endpoints)."""

import datetime as dt
import json
import os

import pytest

from barlake.operators import records as rec
from barlake.plans import sync
from barlake.sinks.commits import CommitLog
from barlake.sinks.landing import Landing
from barlake.sources import api
from barlake.sources.api import pull_responses
from barlake.streaming import sync as sync_stream
from barlake.tables import SYNC_RESPONSES, SYNCED_RECORDS, read_table


def test_pull_and_explode(spark, workdir):
    pages = {
        # Made-up API pages for the test: an array, a single object, and a broken body.
        "a.json": json.dumps([{"id": 1, "name": "x", "value": "12.5kg"}, {"id": "2", "status": ""}]),
        "b.json": json.dumps({"id": 3, "name": "y", "value": 4}),
        "c.json": "<html>server error</html>",
    }
    urls = []
    for name, body in pages.items():
        path = os.path.join(workdir, name)
        with open(path, "w") as fh:
            fh.write(body)
        urls.append("file://" + path)
    urls.append("file://" + os.path.join(workdir, "missing.json"))
    responses = pull_responses(spark, urls, headers={"Authorization": "Bearer made-up-token"}, first_response_id=10)
    rows = {r.response_id: r for r in responses.collect()}
    assert sorted(rows) == [10, 11, 12, 13]
    assert rows[13].http_status == 0 and rows[10].http_status == 200
    projected = {(r.response_id, r.position): (r.id, r.value, r.status)
                 for r in rec.project_sync(rec.api_records(responses)).collect()}
    assert projected == {(10, 0): ("1", 12.5, "active"), (10, 1): ("2", None, "active"), (11, 0): ("3", 4.0, "active")}
    assert {r.response_id: r.problem for r in rec.fetch_errors(responses).collect()} == {12: "unparseable_body",
                                                                                         13: "http_error"}


def _files(folder):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(folder) for f in names)


def _rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_scheduled_sync_lands_everything_once(spark, data_root, workdir, tables):
    root = os.path.join(data_root, tables)
    merged = sync.pull_land_sync(spark, root, workdir)
    assert _rows(merged) == _rows(sync.merged_sync(spark, root))
    landed = Landing(spark, f"{workdir}/landed").read()
    assert _rows(landed) == _rows(read_table(spark, root, "sync_responses")), "failures included, bodies as received"
    assert _rows(sync_stream.cycle_summaries(spark, workdir)) == _rows(sync.run_summaries(spark, root))
    rejects = spark.read.parquet(f"{workdir}/sync_rejects").drop("batch_id")
    assert _rows(rejects) == _rows(sync.sync_rejects(spark, root))
    before = _files(workdir)
    sync.pull_land_sync(spark, root, workdir)
    assert _files(workdir) == before, "a second run without new pages writes nothing"


def _page(number, hour, body, status=200):
    """A made-up page of the API."""
    return number, f"https://feed.example.net/{number}", dt.datetime(2024, 5, 1, hour), status, body


def test_a_cycle_in_parts_has_one_summary_row(spark, workdir):
    stored = spark.createDataFrame([], SYNCED_RECORDS)
    pages = [_page(1, 1, '[{"id": 1}, {"id": 2}]'), _page(2, 7, "", 429), _page(3, 5, '[{"id": 1}, {}]'), _page(4, 8, "[]")]
    recorded = spark.createDataFrame(pages, SYNC_RESPONSES)
    for upto in (2, 3, 4):
        asked = recorded.where(f"response_id <= {upto}").select("response_id", "url")
        sync_stream.pull_and_merge(spark, asked, api.replay_service(recorded), stored, workdir)
    found = {r.timestamp: (r.success, r.records_synced) for r in sync_stream.cycle_summaries(spark, workdir).collect()}
    assert found == {"2024-05-01T00:00:00.000Z": (True, 3), "2024-05-01T06:00:00.000Z": (True, 0)}


def test_answers_landed_before_a_failure_are_merged_by_the_next_run(spark, workdir, monkeypatch):
    stored = spark.createDataFrame([], SYNCED_RECORDS)
    recorded = spark.createDataFrame([_page(1, 1, '[{"id": 1}]'), _page(2, 7, '[{"id": 2}]')], SYNC_RESPONSES)
    pages, service = recorded.select("response_id", "url"), api.replay_service(recorded)
    with monkeypatch.context() as broken:
        broken.setattr(sync_stream, "process_sync_batch", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sync_stream.pull_and_merge(spark, pages.where("response_id = 1"), service, stored, workdir)
    sync_stream.pull_and_merge(spark, pages, service, stored, workdir)
    assert {r.id for r in sync_stream.current_sync_table(spark, workdir).collect()} == {"1", "2"}
    assert CommitLog(spark, f"{workdir}/_merged").latest()[0] == 2


def test_services(spark, workdir):
    path = os.path.join(workdir, "page.json")
    with open(path, "w") as file:
        file.write('{"id": "ä"}')
    pages = spark.createDataFrame([(1, f"file://{path}"), (2, f"file://{workdir}/none")], "response_id long, url string")
    found = {r.response_id: r for r in api.http_service({"Authorization": "Bearer made-up"})(pages).collect()}
    assert (found[1].http_status, found[1].body, found[2].http_status) == (200, '{"id": "ä"}', 0)
    recorded = spark.createDataFrame([_page(1, 1, "[]")], SYNC_RESPONSES)
    asked = recorded.select("response_id", "url").unionByName(pages.where("response_id = 2"))
    for headers, expected in (({"Authorization": "Bearer made-up"}, {1: 200, 2: 404}), (None, {1: 401, 2: 401})):
        answers = api.replay_service(recorded, headers, token="made-up")(asked)
        assert {r.response_id: r.http_status for r in answers.collect()} == expected

"""Pulling JSON pages from an API as a Spark data source.

One input partition per URL, so pages are fetched in parallel by executors; each fetch yields one
row shaped like a landed response (response_id, url, fetched_at, http_status, body), which the
sync jobs explode into records with :func:`barlake.operators.records.api_records`.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from barlake.session import ship_package

RESPONSE_SCHEMA = "response_id bigint, url string, fetched_at timestamp_ntz, http_status int, body string"


#: Answers requested pages: takes rows of (response_id, url), gives one landed response for each.
Service = Callable[[DataFrame], DataFrame]


def fetch(url: str, headers: dict[str, str], timeout: float) -> tuple[dt.datetime, int, str]:
    """Time, status and body of one answer; status 0 and the error as body when there was none."""
    import urllib.error
    import urllib.request
    request = urllib.request.Request(url, headers=headers)
    fetched = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as resp:
            return fetched, getattr(resp, "status", None) or 200, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as exc:
        return fetched, exc.code, exc.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, OSError) as exc:
        return fetched, 0, str(exc)


def http_service(headers: dict[str, str] | None = None, timeout: float = 30.0) -> Service:
    """Pulls pages over HTTP with the given headers, in as many tasks as the cluster has cores."""

    def pull(pages: DataFrame) -> DataFrame:
        ship_package(pages.sparkSession)

        def answers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for page in batch.itertuples(index=False):
                    row = (page.response_id, page.url, *fetch(page.url, headers or {}, timeout))
                    yield pd.DataFrame([row], columns=["response_id", "url", "fetched_at", "http_status", "body"])

        spread = pages.repartition(pages.sparkSession.sparkContext.defaultParallelism, "response_id")
        return spread.mapInPandas(answers, RESPONSE_SCHEMA)

    return pull


def replay_service(recorded: DataFrame, headers: dict[str, str] | None = None, token: str | None = None) -> Service:
    """Gives recorded answers again instead of calling the API, for tests and rebuilds.

    With a ``token``, pages pulled without it in the Authorization header are refused with status 401.
    A page that was never recorded is answered with status 404, at no known time.
    """
    refused = token is not None and (headers or {}).get("Authorization") != f"Bearer {token}"

    def pull(pages: DataFrame) -> DataFrame:
        answer = recorded.select("response_id", "url", "fetched_at", "http_status", "body", F.lit(True).alias("_known"))
        found = pages.select("response_id", "url").join(answer, ["response_id", "url"], "left")
        body = F.when(F.col("_known"), F.col("body")).otherwise("")
        status = F.coalesce("http_status", F.lit(404))
        if refused:
            status, body = F.lit(401), F.lit("")
        return found.select("response_id", "url", "fetched_at", status.alias("http_status"), body.alias("body"))

    return pull


class _Page(InputPartition):
    def __init__(self, index: int, url: str):
        self.index = index
        self.url = url


class ApiPullReader(DataSourceReader):
    """Reads one landed-response row per URL; each URL is its own input partition."""
    def __init__(self, options: dict):
        self.urls = json.loads(options.get("urls", "[]"))
        self.headers = json.loads(options.get("headers", "{}"))
        self.timeout = float(options.get("timeout", "30"))
        self.first_id = int(options.get("first_response_id", "0"))

    def partitions(self):
        return [_Page(i, u) for i, u in enumerate(self.urls)]

    def read(self, partition):
        yield (self.first_id + partition.index, partition.url, *fetch(partition.url, self.headers, self.timeout))


class ApiPullSource(DataSource):
    """``spark.read.format("barlake_api").option("urls", json_list)`` with header authentication."""

    @classmethod
    def name(cls):
        return "barlake_api"

    def schema(self):
        return RESPONSE_SCHEMA

    def reader(self, schema):
        return ApiPullReader(self.options)


def pull_responses(spark: SparkSession, urls: list[str], headers: dict[str, str] | None = None,
                   first_response_id: int = 0, timeout: float = 30.0) -> DataFrame:
    """Fetch every URL once (in parallel) and return one landed-response row per URL."""
    ship_package(spark)
    spark.dataSource.register(ApiPullSource)
    return (spark.read.format("barlake_api").option("urls", json.dumps(urls))
            .option("headers", json.dumps(headers or {})).option("first_response_id", str(first_response_id))
            .option("timeout", str(timeout)).load())

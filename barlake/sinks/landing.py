"""Landed API answers, with a ledger of the pages that were pulled."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from barlake.sinks.commits import CommitLog
from barlake.sources.api import Service
from barlake.tables import SYNC_RESPONSES


class Landing:
    """Answers below ``path``, one folder per pull.

    A page is pulled until its answer has landed, whatever the answer was, and never again.  Answers
    count as landed once their folder is in the ledger, so a pull that is cut short starts anew.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ledger = CommitLog(spark, f"{self.path}/_ledger")

    def pulls(self) -> list[str]:
        """The folders of all pulls, in order."""
        return self.ledger.latest()[1].get("pulls", [])

    def read(self, pulls: list[str] | None = None) -> DataFrame:
        """The answers of some pulls, by default of all, as received."""
        folders = self.pulls() if pulls is None else pulls
        if not folders:
            return self.spark.createDataFrame([], SYNC_RESPONSES)
        return self.spark.read.schema(SYNC_RESPONSES).parquet(*folders)

    def pull(self, pages: DataFrame, service: Service) -> bool:
        """Pull the pages (response_id, url) that have not landed yet; says whether there were any."""
        number, state = self.ledger.latest()
        asked = pages.select("response_id", "url").dropDuplicates(["response_id"])
        missing = asked.join(self.read().select("response_id"), "response_id", "left_anti")
        if missing.isEmpty():
            return False
        folder = f"{self.path}/pull={number + 1:06d}-{uuid.uuid4().hex[:8]}"
        service(missing).select(*SYNC_RESPONSES.names).write.parquet(folder)
        self.ledger.commit(number + 1, {"pulls": [*state.get("pulls", []), folder]})
        return True

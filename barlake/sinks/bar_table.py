"""The stored bar table, kept in one folder per month and load.

A load writes the months it touches to new folders and commits which folder each month now has, so
other months keep their files and a failed load changes nothing.  The table may start from an existing
Parquet dataset: months that no load has touched are read from there and never copied.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.text import ntz_literal
from barlake.operators import keys, merge
from barlake.sinks.commits import CommitLog
from barlake.sinks.tables import PARTITION, write_market_table
from barlake.tables import MARKET_BARS, MARKET_COLUMNS


def month_of(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM")


def _within(months: list[str]) -> Column:
    """Bars of the given months, with bounds on the date that reach the Parquet scan."""
    first, last = (dt.datetime.strptime(m, "%Y-%m") for m in (min(months), max(months)))
    after = (last.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return (F.col("date") >= ntz_literal(first)) & (F.col("date") < ntz_literal(after)) & month_of(F.col("date")).isin(months)


class BarTable:
    """Stored bars below ``path``, at first those of the Parquet dataset ``base``, if given."""

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log = CommitLog(spark, f"{self.path}/_commits")
        self._start = {"base": base, "months": {}, "max_id": None}

    def _state(self) -> tuple[int, dict]:
        number, state = self.log.latest()
        return number, state or self._start

    def folders(self) -> dict[str, str]:
        """The current folder of every month that a load has written."""
        return self._state()[1]["months"]

    def read(self, months: list[str] | None = None) -> DataFrame:
        """The bars of the table, or of some months (``yyyy-MM``) only."""
        return self._read(self._state()[1], months)

    def _read(self, state: dict, months: list[str] | None = None) -> DataFrame:
        written = state["months"]
        folders = [folder for month, folder in written.items() if months is None or month in months]
        reader = self.spark.read.schema(MARKET_BARS)
        bars = reader.parquet(*folders) if folders else self.spark.createDataFrame([], MARKET_BARS)
        if state["base"]:
            first = reader.parquet(state["base"])
            if months is not None:
                left = [m for m in months if m not in written]
                first = first.where(_within(left)) if left else first.limit(0)
            elif written:
                first = first.where(~F.coalesce(month_of(F.col("date")).isin(list(written)), F.lit(False)))
            bars = bars.unionByName(first) if folders else first
        return bars.select(*MARKET_COLUMNS)

    def upsert(self, batch: DataFrame, now: dt.datetime) -> None:
        """Merge a transformed batch on (symbol, date), rewriting only the months it holds.

        A NULL or repeated key in the batch raises before anything is written.  New bars get ids above
        every id that the table ever had.
        """
        held_here = not batch.is_cached
        batch = batch.persist() if held_here else batch
        try:
            keys.assert_unique_keys(batch)
            # A batch spans few months, at most those of the whole history.
            months = [r[0] for r in batch.select(month_of(F.col("date"))).distinct().collect()]
            if months:
                self._load(batch, sorted(months), now)
        finally:
            if held_here:
                batch.unpersist()

    def max_id(self) -> int:
        """The greatest id that the table ever had; new ones go above it."""
        return self._top(self._state()[1])

    def _top(self, state: dict) -> int:
        return state["max_id"] if state["max_id"] is not None else keys.max_id(self._read(state))

    def _load(self, batch: DataFrame, months: list[str], now: dt.datetime) -> None:
        number, state = self._state()
        top = self._top(state)
        joined = merge.join_bars(self._read(state, months), batch, now).persist()
        try:
            self._write(number, state, merge.number_new_rows(joined, top), months, lambda: top + joined.where("not _in_t").count())
        finally:
            joined.unpersist()

    def insert(self, bars: DataFrame) -> None:
        """Add numbered bars whose keys the table lacks; nothing else changes."""
        number, state = self._state()
        months = sorted(r[0] for r in bars.select(month_of(F.col("date"))).distinct().collect())
        if months:
            both = self._read(state, months).unionByName(bars.select(*MARKET_COLUMNS))
            self._write(number, state, both, months, lambda: max(self._top(state), keys.max_id(bars)))

    def _write(self, number: int, state: dict, bars: DataFrame, months: list[str], top: Callable[[], int]) -> None:
        """Write whole months to a new folder, then commit it."""
        folder = f"{self.path}/load={number + 1:06d}-{uuid.uuid4().hex[:8]}"
        write_market_table(bars, folder)
        written = {month: f"{folder}/{PARTITION}={month}" for month in months}
        self.log.commit(number + 1, {"base": state["base"], "months": state["months"] | written, "max_id": top()})

    def publish(self, name: str) -> None:
        """Create or replace the catalog view ``name``, which shows the table as it is now."""
        state = self._state()[1]
        columns = ", ".join(MARKET_COLUMNS)
        loads: dict[str, list[str]] = {}
        for month, folder in sorted(state["months"].items()):
            loads.setdefault(folder.rsplit("/", 1)[0], []).append(month)
        parts = [
            f"SELECT {columns} FROM parquet.`{load}/{PARTITION}={{{','.join(months)}}}`" for load, months in loads.items()
        ]
        if state["base"]:
            months = ", ".join(f"'{m}'" for m in state["months"]) or "''"
            kept = f"coalesce(date_format(date, 'yyyy-MM') NOT IN ({months}), true)"
            parts.append(f"SELECT {columns} FROM parquet.`{state['base']}` WHERE {kept}")
        if parts:
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {' UNION ALL '.join(parts)}")

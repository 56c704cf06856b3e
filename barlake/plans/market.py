"""Market-bar jobs: scans, indicators, the keyed upsert, views, snapshots and audits."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barlake.operators import history as hist
from barlake.operators import indicators as ind
from barlake.operators import keys, merge, quality, views
from barlake.operators.indicators import nan_columns_to_null
from barlake.session import new_work_dir
from barlake.sinks import tables as sinks
from barlake.sinks.bar_table import BarTable
from barlake.sources import bars as src
from barlake.sources import provider
from barlake.tables import MARKET_BARS, MARKET_COLUMNS, read_table, table_path

log = logging.getLogger(__name__)

# Pinned defaults so that reports over a table folder are reproducible: the run time of the
# market job and the report date of the views.  Live runs pass ``now=`` / ``as_of=`` explicitly.
RUN_TIME = dt.datetime(2025, 1, 2, 0, 0, 0)
REPORT_DATE = dt.date(2024, 12, 31)


def _extracts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_extracts")


def _market(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_bars")


def stored_bars(spark: SparkSession, root: str, out_dir: str) -> BarTable:
    """The stored bar table below ``out_dir``, which starts from the one in the table folder."""
    return BarTable(spark, f"{out_dir}/market_data", base=table_path(root, "market_bars"))


def normalized_bars(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars with column names lower-cased and spaces turned into underscores."""
    return src.normalize_columns(_extracts(spark, root))


def latest_bars(spark: SparkSession, root: str) -> DataFrame:
    """One bar per (symbol, date) from the most recent extraction."""
    return src.latest_bars(_extracts(spark, root))


def scan_bars(spark: SparkSession, root: str, now: dt.datetime = RUN_TIME, period: str = "1mo",
              symbols=None) -> DataFrame:
    """Bars of a symbol list (default: all) over a trailing period, latest extraction per bar."""
    return src.bars_scan(_extracts(spark, root), now, period, symbols)


def feeds_union(spark: SparkSession, root: str) -> DataFrame:
    """The stored bar table stacked with the landed extractions, by column name."""
    return src.union_feeds([_market(spark, root), src.normalize_columns(_extracts(spark, root))])


def extraction_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Indicators per (symbol, extraction), as each monthly run computed them."""
    return ind.extraction_indicators(_extracts(spark, root))


def history_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Indicators over each symbol's full consolidated history."""
    return ind.history_indicators(_extracts(spark, root))


def load_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the landed bars held by more than one row (or with a NULL part)."""
    return keys.duplicate_keys(src.normalize_columns(_extracts(spark, root)))


def daily_summary(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Last 30 days of stored bars with trend labels, newest first."""
    return views.daily_summary(_market(spark, root), as_of)


def top_performers(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Symbols ranked by mean daily return over the last 30 days."""
    return views.top_performers(_market(spark, root), as_of)


def published_views(spark: SparkSession, root: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Publish the daily_summary and top_performers views and read daily_summary back through SQL."""
    views.publish_views(spark, _market(spark, root), as_of)
    return spark.sql("SELECT * FROM daily_summary")


def new_bar_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids for bar keys of the full history that the stored table does not hold yet."""
    return merge.surrogate_ids(_market(spark, root), ind.history_indicators(_extracts(spark, root)))


def upsert_history(spark: SparkSession, root: str, now: dt.datetime = RUN_TIME,
                   out_dir: str | None = None) -> DataFrame:
    """Merge the full-history transform into the stored bar table and return the table."""
    table = stored_bars(spark, root, out_dir or new_work_dir(spark, "market_data"))
    table.upsert(ind.history_indicators(_extracts(spark, root)), now)
    return table.read()


def stale_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars whose indicators differ from a full-history recomputation."""
    return hist.stale_indicators(_market(spark, root), ind.history_indicators(_extracts(spark, root)))


def bar_quality_checks(spark: SparkSession, root: str, now: dt.datetime = RUN_TIME,
                       out_dir: str | None = None) -> DataFrame:
    """Run the bar-table checks and append the results to a data_quality_checks table."""
    rows = quality.bar_quality_checks(_market(spark, root), now)
    path = f"{out_dir or new_work_dir(spark, 'quality')}/data_quality_checks"
    return sinks.append_with_ids(spark, rows, path)


def market_backfill(spark: SparkSession, root: str, now: dt.datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Insert the bars that the stored table lacks and the provider's answers hold; returns them.

    Of several answers with a bar the latest counts.  Indicators are computed over the stored and new bars
    of each symbol together.  Stored bars stay as they are; failed answers are listed in ``failed_answers``.
    """
    out_dir = out_dir or new_work_dir(spark, "backfill")
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    table = stored_bars(spark, root, out_dir)
    answers = provider.answer_bars(spark.read.parquet(table_path(root, "provider_answers")))
    answers.where("error is not null").select("request_id", "symbol", "extracted_at", "error").write.mode("overwrite").parquet(
        f"{out_dir}/failed_answers")
    usable = provider.unadjusted(answers.where("error is null")).where("close is not null and volume is not null")
    newest = src.latest_per_key(usable.drop("error"), ["symbol", "date"], F.struct("extracted_at", "request_id"))
    stored = table.read().where("symbol is not null and date is not null")
    missing = newest.drop("request_id").join(stored.select("symbol", "date"), ["symbol", "date"], "left_anti")
    fresh = keys.assign_ids(missing, table.max_id())
    around = stored.join(fresh.select("symbol").distinct(), "symbol", "left_semi").select(*fresh.columns, F.lit(False).alias("_new"))
    series = ind.add_indicators(fresh.withColumn("_new", F.lit(True)).unionByName(around), order=("date", "id"))
    inserted = series.where("_new").withColumn("loaded_at", F.lit(str(now)).cast("timestamp_ntz")).select(*MARKET_COLUMNS)
    inserted.write.mode("overwrite").parquet(f"{out_dir}/inserted")
    written = spark.read.schema(MARKET_BARS).parquet(f"{out_dir}/inserted")
    table.insert(written)
    return written


# ---- the batch job -----------------------------------------------------------------------------

def transformed_batch(spark: SparkSession, root: str, now: dt.datetime = RUN_TIME, period: str = "1mo",
                      symbols=None) -> DataFrame:
    """The trailing-period batch after the transform (indicators warm up inside the batch)."""
    return ind.transform_bars(src.bars_scan(_extracts(spark, root), now, period, symbols))


def rerun_with_history(spark: SparkSession, root: str, now: dt.datetime = RUN_TIME, period: str = "1mo",
                       symbols=None, warmup: int = 9) -> DataFrame:
    """The trailing-period transform with exact indicators from stored history.

    Each batch symbol's series is prefixed with its ``warmup`` latest stored bars before the
    batch's first date (only dates and market data are used), the indicators are computed over
    the combined series, and only batch rows are returned.
    """
    batch = nan_columns_to_null(src.bars_scan(_extracts(spark, root), now, period, symbols))
    return ind.with_stored_history(batch, _market(spark, root), warmup)


def stage_counts(spark: SparkSession, root: str, now: dt.datetime = RUN_TIME, period: str = "1mo",
                 symbols=None) -> DataFrame:
    """Bars per symbol extracted, kept by the transform, and loaded, for one batch run."""
    scanned = src.bars_scan(_extracts(spark, root), now, period, symbols)
    return stage_count_rows(scanned)


def stage_count_rows(scanned: DataFrame) -> DataFrame:
    """Rows of (stage, symbol, records) for a scanned batch: extracted, kept by the transform, loaded."""
    complete = F.col("close").isNotNull() & ~F.isnan("close") & F.col("volume").isNotNull()
    per = scanned.groupBy("symbol").agg(F.count(F.lit(1)).alias("extracted"),
                                        F.count_if(complete).alias("transformed"))
    per = per.withColumn("loaded", F.col("transformed"))
    return per.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col("symbol").alias("symbol"), F.col(s).cast("long").alias("records"))
        for s in ("extracted", "transformed", "loaded")])).alias("_s")).select("_s.*")


def snapshot_batch(spark: SparkSession, root: str, now: dt.datetime = RUN_TIME,
                   snapshot_root: str | None = "default") -> DataFrame:
    """Write the transformed batch as ``market_data_<stamp>`` and return what was written.

    By default the folder stands in the job's work area.  With None nothing is written, and then,
    as after a failed write, no rows return.
    """
    batch = transformed_batch(spark, root, now)
    path = _try_snapshot(batch, new_work_dir(spark, "snapshots") if snapshot_root == "default" else snapshot_root, now)
    if path is None:
        return spark.createDataFrame([], batch.schema)
    return spark.read.parquet(path)


def market_batch_run(spark: SparkSession, root: str, now: dt.datetime = RUN_TIME, period: str = "1mo",
                     out_dir: str | None = None) -> DataFrame:
    """The market job end to end; returns the merged bar table, or no rows for an empty extract.

    scan -> transform -> key check -> merge into the stored table -> views -> snapshot -> audit.
    """
    out_dir = out_dir or new_work_dir(spark, "market_run")
    table = stored_bars(spark, root, out_dir)
    report = run_market_job(spark, _extracts(spark, root), table, now, out_dir, period)
    return table.read() if report["loaded"] else table.read().limit(0)


def run_market_job(spark: SparkSession, extracts: DataFrame, table: BarTable, now: dt.datetime,
                   out_dir: str, period: str = "1mo", symbols=None, snapshot_root: str | None = "default",
                   namespace: str = "market", warm_from_stored: bool = False) -> dict:
    """Run the market job on a stored bar table; returns the written paths and the per-stage totals.

    Only the months of the batch are rewritten.  The views stand in the catalog schema ``namespace``:
    they show the table as the latest run left it, over the 30 days before the day they are read.

    An empty extract stops before any write ('empty' audit row).  A NULL or repeated key fails
    the load before anything is written ('failed' audit row, then the error is raised).  A failed
    snapshot is logged and does not fail the run.  With ``warm_from_stored`` the indicators are
    computed with each symbol's latest stored bars prepended, so they do not warm up again inside
    the period.
    """
    import uuid
    run_id = str(uuid.uuid4())
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    audit_path = f"{out_dir}/etl_audit_log"
    report: dict = {"run_id": run_id, "loaded": False, "snapshot_path": None, "views": []}
    held = []
    try:
        scanned = src.bars_scan(extracts, now, period, symbols).persist()
        held.append(scanned)
        if warm_from_stored:
            batch = ind.with_stored_history(nan_columns_to_null(scanned), table.read()).persist()
        else:
            batch = ind.transform_bars(scanned).persist()
        held.append(batch)
        # Rows before the drop tell an empty extract apart from one whose bars were all
        # incomplete; the key check runs on the batch that would be loaded.
        extracted = keys.check_batch_keys(scanned)
        if extracted == 0:
            report["stage_totals"] = {"extracted": 0, "transformed": 0, "loaded": 0}
            status, loaded = "empty", 0
        else:
            status, loaded = "success", keys.check_batch_keys(batch)
            _load_batch(spark, scanned, batch, table, now, out_dir, snapshot_root, namespace, report)
    except Exception as exc:
        sinks.append_audit(spark, audit_path, run_id, started, "failed", 0, str(exc))
        raise
    finally:
        for df in held:
            df.unpersist()
    sinks.append_audit(spark, audit_path, run_id, started, status, loaded, None)
    report["audit_path"] = audit_path
    return report


def _load_batch(spark: SparkSession, scanned: DataFrame, batch: DataFrame, table: BarTable, now: dt.datetime,
                out_dir: str, snapshot_root: str | None, namespace: str, report: dict) -> None:
    """Merge a batch, publish views, write the snapshot and count; fills ``report``."""
    table.upsert(batch, now)
    report["loaded"] = True
    try:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
        table.publish(f"{namespace}.stored_bars")
        report["views"] = views.publish_catalog_views(spark, namespace, "stored_bars")
    except Exception as exc:  # the load stands without its views
        log.warning("views not published: %s", exc)
    report["snapshot_path"] = _try_snapshot(batch, f"{out_dir}/snapshots" if snapshot_root == "default" else snapshot_root, now)
    # Per-symbol counts grow with the symbols, so they are written as a table; the stage totals
    # are observed while writing it.
    counts_path = f"{out_dir}/stage_counts"
    totals = Observation("stage_totals")
    stages = ("extracted", "transformed", "loaded")
    sums = [F.sum(F.when(F.col("stage") == s, F.col("records")).otherwise(0)).alias(s) for s in stages]
    stage_count_rows(scanned).observe(totals, *sums).write.mode("overwrite").parquet(counts_path)
    report["stage_counts_path"] = counts_path
    report["stage_totals"] = {k: int(v or 0) for k, v in totals.get.items()}


def _try_snapshot(batch: DataFrame, snapshot_root: str | None, now: dt.datetime) -> str | None:
    """Write the snapshot; None when no root is configured or the write failed, which is logged."""
    try:
        return sinks.write_snapshot(batch, snapshot_root, now)
    except Exception as exc:
        log.warning("snapshot failed: %s", exc)
        return None

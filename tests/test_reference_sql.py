"""Each deterministic report equals its reference SQL run by DuckDB on the same tables."""

import os

import pytest

from barlake.plans import backups, history, market, market_sql, runs, runs_sql
from oracle import compare, duckdb_frame

CASES = [
    ("latest_bars", market.latest_bars, market_sql.LATEST_BARS_SQL, False),
    ("bars_scan", market.scan_bars, market_sql.BARS_SCAN_SQL, False),
    ("normalize_columns", market.normalized_bars, market_sql.NORMALIZED_BARS_SQL, False),
    ("union_feeds", market.feeds_union, market_sql.UNION_FEEDS_SQL, False),
    ("history_indicators", market.history_indicators, market_sql.HISTORY_INDICATORS_SQL, False),
    ("extraction_indicators", market.extraction_indicators, market_sql.EXTRACTION_INDICATORS_SQL, False),
    ("transformed_batch", market.transformed_batch, market_sql.TRANSFORMED_BATCH_SQL, False),
    ("unique_key_check", market.load_key_check, market_sql.UNIQUE_KEY_CHECK_SQL, False),
    ("daily_summary", market.daily_summary, market_sql.DAILY_SUMMARY_SQL, True),
    ("top_performers", market.top_performers, market_sql.TOP_PERFORMERS_SQL, True),
    ("stage_counts", market.stage_counts, market_sql.STAGE_COUNTS_SQL, False),
    ("rerun_with_history", market.rerun_with_history, market_sql.RERUN_WITH_HISTORY_SQL, False),
    ("stale_indicators", market.stale_indicators, market_sql.STALE_INDICATORS_SQL, False),
    ("bar_gaps", history.bar_gaps, market_sql.BAR_GAPS_SQL, False),
    ("bar_restatements", history.bar_restatements, market_sql.BAR_RESTATEMENTS_SQL, False),
    ("corporate_actions", history.corporate_actions, market_sql.CORPORATE_ACTIONS_SQL, False),
    ("split_adjusted_history", history.split_adjusted_history, market_sql.SPLIT_ADJUSTED_HISTORY_SQL, False),
    ("symbol_coverage", history.symbol_coverage, market_sql.SYMBOL_COVERAGE_SQL, False),
    ("extraction_runs", history.extraction_runs, market_sql.EXTRACTION_RUNS_SQL, False),
    ("trend_crossovers", history.trend_crossovers, market_sql.TREND_CROSSOVERS_SQL, False),
    ("top_performers_daily", history.top_performers_daily, market_sql.TOP_PERFORMERS_DAILY_SQL, False),
    ("monthly_returns", history.monthly_returns, market_sql.MONTHLY_RETURNS_SQL, False),
    ("volume_spikes", history.volume_spikes, market_sql.VOLUME_SPIKES_SQL, False),
    ("symbol_freshness", history.symbol_freshness, market_sql.SYMBOL_FRESHNESS_SQL, False),
    ("run_outcome_counts", runs.run_outcome_counts, runs_sql.RUN_OUTCOME_COUNTS_SQL, False),
    ("run_error_summary", runs.run_error_summary, runs_sql.RUN_ERROR_SUMMARY_SQL, False),
    ("history_prune", runs.history_prune, runs_sql.HISTORY_PRUNE_SQL, False),
    ("retry_chains", runs.retry_chains, runs_sql.RETRY_CHAINS_SQL, False),
    ("backup_readiness", backups.backup_readiness, runs_sql.BACKUP_READINESS_SQL, False),
    ("snapshot_retention", backups.snapshot_retention, runs_sql.SNAPSHOT_RETENTION_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, job, sql, ordered):
    root = os.path.join(data_root, scale)
    problems = compare(job(spark, root), duckdb_frame(root, sql), ordered=ordered)
    assert not problems, problems


# On the odd tables some bars have different rows landed at the same instant, where the latest
# row is any one of them; the reports that do not depend on that choice must still match.
ODD_SAFE = ["normalize_columns", "extraction_indicators", "union_feeds", "unique_key_check",
            "daily_summary", "top_performers", "stage_counts", "bar_gaps", "corporate_actions",
            "extraction_runs", "run_outcome_counts", "run_error_summary", "symbol_freshness",
            "history_prune", "retry_chains", "backup_readiness", "snapshot_retention"]


@pytest.mark.parametrize("name,job,sql,ordered", [c for c in CASES if c[0] in ODD_SAFE],
                         ids=[c[0] for c in CASES if c[0] in ODD_SAFE])
def test_odd_tables(spark, data_root, name, job, sql, ordered):
    root = os.path.join(data_root, "odd")
    problems = compare(job(spark, root), duckdb_frame(root, sql), ordered=ordered)
    assert not problems, problems

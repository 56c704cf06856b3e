"""Reports over the landed bar history: coverage, gaps, restatements, actions and back-tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake import constants as C
from barlake.operators import history as hist
from barlake.operators import indicators as ind
from barlake.sources import bars as src
from barlake.tables import read_table


def _extracts(spark: SparkSession, root: str) -> DataFrame:
    return src.normalize_columns(read_table(spark, root, "bar_extracts"))


def bar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Trading days missing inside each symbol's history."""
    return hist.bar_gaps(_extracts(spark, root))


def bar_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose values changed between extractions."""
    return hist.bar_restatements(_extracts(spark, root))


def corporate_actions(spark: SparkSession, root: str) -> DataFrame:
    """Dividends and splits as the provider last reported them."""
    return hist.corporate_actions(src.latest_bars(_extracts(spark, root)))


def split_adjusted_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars restated on today's share basis using later reported splits."""
    actions = hist.corporate_actions(src.latest_bars(_extracts(spark, root)))
    return hist.split_adjusted(read_table(spark, root, "market_bars"), actions)


def symbol_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol summary of the landed history."""
    return hist.symbol_coverage(_extracts(spark, root))


def extraction_runs(spark: SparkSession, root: str) -> DataFrame:
    """Per-extraction summary of what landed."""
    return hist.extraction_runs(_extracts(spark, root))


def trend_crossovers(spark: SparkSession, root: str) -> DataFrame:
    """Days on which each symbol's trend label flips over its full history."""
    return hist.trend_crossovers(ind.history_indicators(_extracts(spark, root)))


def top_performers_daily(spark: SparkSession, root: str, days: int = C.VIEW_DAYS) -> DataFrame:
    """30-day top-performer figures as of every trading day, for back-testing the ranking."""
    return hist.rolling_top_performers(ind.history_indicators(_extracts(spark, root)), days)


def return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile daily returns per symbol."""
    return hist.return_quantiles(ind.history_indicators(_extracts(spark, root)))


def trend_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What following the trend label would have earned, per symbol."""
    return hist.trend_backtest(ind.history_indicators(_extracts(spark, root)))


def market_beta(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's beta and correlation with the market as a whole."""
    return hist.market_beta(ind.history_indicators(_extracts(spark, root)))


def monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month close returns per symbol over the consolidated history."""
    return hist.monthly_returns(ind.history_indicators(_extracts(spark, root)))


def volume_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Bars trading more than three times their previous 20 bars' mean volume."""
    return hist.volume_spikes(ind.history_indicators(_extracts(spark, root)))


def symbol_freshness(spark: SparkSession, root: str, now=None) -> DataFrame:
    """How current each symbol's landed bars are at the run time (default: the market job's)."""
    from barlake.plans.market import RUN_TIME
    return hist.symbol_freshness(_extracts(spark, root), now or RUN_TIME)

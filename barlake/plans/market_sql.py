"""Reference SQL (DuckDB dialect) stating what the market and history reports return.

Each constant reads the tables as views under their own names (``bar_extracts``,
``market_bars``) and is used by the tests to check the Spark jobs on real table folders.
Undefined values follow the jobs: NaN is read as NULL and zero divisors give NULL.
"""


# Undefined doubles are recognised through their text form: DuckDB can fold isnan() to false
# from Parquet statistics on filtered scans.
def _isnan(c: str) -> str:
    return f"(CAST({c} AS VARCHAR) IN ('nan', '-nan'))"


def _nn(c: str) -> str:
    return f"CASE WHEN {_isnan(c)} THEN NULL ELSE {c} END"


def _fin(c: str) -> str:
    return f"CASE WHEN CAST({c} AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf') THEN NULL ELSE {c} END"


_NEWEST = f"extracted_at DESC, {_nn('close')} DESC NULLS LAST, volume DESC NULLS LAST"
LATEST_BARS_SQL = f"""
SELECT date, open, high, low, close, volume, dividends, stock_splits, symbol, extracted_at
FROM bar_extracts
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY {_NEWEST}) = 1
"""

BARS_SCAN_SQL = f"""
SELECT date, open, high, low, close, volume, dividends, stock_splits, symbol, extracted_at
FROM bar_extracts
WHERE extracted_at <= TIMESTAMP '2025-01-02 00:00:00' AND date >= TIMESTAMP '2024-12-02 00:00:00'
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY {_NEWEST}) = 1
"""

NORMALIZED_BARS_SQL = "SELECT * FROM bar_extracts"


def _indicators(source: str, series: str, carry: str = "", keep: str = "TRUE", order: str = "date") -> str:
    """Indicator CTE chain over ``source`` (a parenthesised query), series keys ``series``.

    ``carry`` lists extra source columns to pass through and ``keep`` filters the output rows.
    """
    w = f"PARTITION BY {series} ORDER BY {order}"
    clean = ", ".join([f"{_nn(c)} AS {c}" for c in ("open", "high", "low", "close")]
                      + ["volume", f"{_nn('dividends')} AS dividends", f"{_nn('stock_splits')} AS stock_splits",
                         "symbol", "extracted_at"] + ([carry] if carry else []))
    return f"""
clean AS (SELECT date, {clean} FROM {source} s),
f AS (SELECT *, last_value(close IGNORE NULLS) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fclose
      FROM clean),
r AS (SELECT *, CASE WHEN lag(fclose) OVER ({w}) <> 0 THEN fclose / lag(fclose) OVER ({w}) - 1 END AS daily_return
      FROM f),
i AS (SELECT *,
        stddev_samp(daily_return) OVER ({w} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS volatility,
        high - low AS price_range,
        CASE WHEN open <> 0 THEN (high - low) / open * 100 END AS price_range_pct,
        avg(close) OVER ({w} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma_5,
        avg(close) OVER ({w} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ma_10
      FROM r),
ind AS (SELECT date, open, high, low, close, volume, dividends, stock_splits, symbol, extracted_at,
               daily_return, volatility, price_range, price_range_pct, ma_5, ma_10
        FROM i WHERE ({keep}) AND close IS NOT NULL AND volume IS NOT NULL)"""


HISTORY_INDICATORS_SQL = f"WITH {_indicators('(' + LATEST_BARS_SQL + ')', 'symbol')}\nSELECT * FROM ind"
_ALL_VALUES = ", ".join(
    f"{c} NULLS FIRST" for c in ("date", "open", "high", "low", "close", "volume", "dividends", "stock_splits"))
EXTRACTION_INDICATORS_SQL = (
    f"WITH {_indicators('(SELECT DISTINCT * FROM bar_extracts)', 'symbol, extracted_at', order=_ALL_VALUES)}\nSELECT * FROM ind")
TRANSFORMED_BATCH_SQL = f"WITH {_indicators('(' + BARS_SCAN_SQL + ')', 'symbol')}\nSELECT * FROM ind"

UNION_FEEDS_SQL = """
SELECT id, date, open, high, low, close, volume, dividends, stock_splits, symbol, extracted_at,
       daily_return, volatility, price_range, price_range_pct, ma_5, ma_10, loaded_at FROM market_bars
UNION ALL
SELECT NULL, date, open, high, low, close, volume, dividends, stock_splits, symbol, extracted_at,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM bar_extracts
"""

UNIQUE_KEY_CHECK_SQL = """
SELECT symbol, date, count(*) AS rows FROM bar_extracts GROUP BY symbol, date
HAVING count(*) > 1 OR symbol IS NULL OR date IS NULL
"""

DAILY_SUMMARY_SQL = f"""
SELECT CAST(date AS DATE) AS trading_date, symbol, {_fin('close')} AS close, volume,
       {_fin('daily_return')} AS daily_return, {_fin('volatility')} AS volatility,
       {_fin('ma_5')} AS ma_5, {_fin('ma_10')} AS ma_10,
       CASE WHEN {_fin('ma_5')} > {_fin('ma_10')} THEN 'Bullish' ELSE 'Bearish' END AS trend
FROM market_bars WHERE date >= TIMESTAMP '2024-12-01 00:00:00'
ORDER BY date DESC, symbol ASC NULLS LAST
"""

TOP_PERFORMERS_SQL = f"""
SELECT symbol, avg({_fin('daily_return')}) AS avg_return, avg({_fin('volatility')}) AS avg_volatility,
       max({_fin('close')}) AS max_price, min({_fin('close')}) AS min_price,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM market_bars WHERE date >= TIMESTAMP '2024-12-01 00:00:00'
GROUP BY symbol ORDER BY avg_return DESC NULLS FIRST, symbol ASC NULLS LAST
"""

STAGE_COUNTS_SQL = f"""
WITH scan AS ({BARS_SCAN_SQL}),
per AS (SELECT symbol, count(*) AS extracted,
               count(*) FILTER (WHERE close IS NOT NULL AND NOT {_isnan('close')} AND volume IS NOT NULL) AS transformed
        FROM scan GROUP BY symbol)
SELECT 'extracted' AS stage, symbol, CAST(extracted AS BIGINT) AS records FROM per
UNION ALL SELECT 'transformed', symbol, CAST(transformed AS BIGINT) FROM per
UNION ALL SELECT 'loaded', symbol, CAST(transformed AS BIGINT) FROM per
"""

_PRIOR = f"""
batch AS ({BARS_SCAN_SQL}),
firsts AS (SELECT symbol, min(date) AS first_date FROM batch GROUP BY symbol),
prior AS (
  SELECT m.symbol, m.date, {_nn('m.open')} AS open, {_nn('m.high')} AS high, {_nn('m.low')} AS low,
         {_nn('m.close')} AS close, m.volume
  FROM market_bars m JOIN firsts f ON m.symbol = f.symbol AND m.date < f.first_date
  QUALIFY row_number() OVER (PARTITION BY m.symbol ORDER BY m.date DESC) <= 9),
combined AS (
  SELECT date, open, high, low, close, volume, dividends, stock_splits, symbol, extracted_at, TRUE AS is_batch
  FROM batch
  UNION ALL
  SELECT date, open, high, low, close, volume, NULL, NULL, symbol, NULL, FALSE FROM prior)"""

RERUN_WITH_HISTORY_SQL = (
    f"WITH {_PRIOR},\n"
    + _indicators("combined", "symbol", carry="is_batch", keep="is_batch")
    + "\nSELECT * FROM ind")

BAR_GAPS_SQL = """
WITH present AS (SELECT DISTINCT symbol, date FROM bar_extracts),
cal AS (SELECT DISTINCT date FROM present),
spans AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM present GROUP BY symbol)
SELECT s.symbol, c.date FROM spans s JOIN cal c ON c.date > s.first_date AND c.date < s.last_date
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.symbol = s.symbol AND p.date = c.date)
"""

BAR_RESTATEMENTS_SQL = f"""
WITH v AS (SELECT symbol, date,
             count(DISTINCT (open, high, low, close, volume)) AS versions,
             count(DISTINCT extracted_at) AS extractions,
             min(extracted_at) AS first_extracted_at, max(extracted_at) AS last_extracted_at,
             arg_min(close, extracted_at) AS first_close, arg_max(close, extracted_at) AS last_close
           FROM bar_extracts GROUP BY symbol, date)
SELECT symbol, date, versions, extractions, first_extracted_at, last_extracted_at,
       {_nn('first_close')} AS first_close, {_nn('last_close')} AS last_close
FROM v WHERE versions >= 2
"""

CORPORATE_ACTIONS_SQL = f"""
WITH l AS ({LATEST_BARS_SQL}),
a AS (SELECT symbol, date, coalesce({_nn('dividends')}, 0.0) AS dividend,
             coalesce({_nn('stock_splits')}, 0.0) AS split_ratio FROM l)
SELECT * FROM a WHERE dividend <> 0 OR split_ratio <> 0
"""

SPLIT_ADJUSTED_HISTORY_SQL = f"""
WITH l AS ({LATEST_BARS_SQL}),
s AS (SELECT symbol, date, {_nn('stock_splits')} AS r FROM l WHERE {_nn('stock_splits')} > 0),
b AS (SELECT m.id, m.symbol, m.date, {_nn('m.open')} AS open, {_nn('m.high')} AS high, {_nn('m.low')} AS low,
             {_nn('m.close')} AS close, m.volume,
             coalesce((SELECT product(s.r) FROM s WHERE s.symbol = m.symbol AND s.date > m.date), 1.0) AS factor
      FROM market_bars m WHERE m.symbol IS NOT NULL)
SELECT id, symbol, date, factor, open / factor AS adj_open, high / factor AS adj_high, low / factor AS adj_low,
       close / factor AS adj_close, volume * factor AS adj_volume FROM b
"""

SYMBOL_COVERAGE_SQL = f"""
WITH l AS ({LATEST_BARS_SQL}),
inc AS (SELECT symbol, count(*) FILTER (WHERE close IS NULL OR {_isnan('close')} OR volume IS NULL) AS incomplete_bars
        FROM l GROUP BY symbol)
SELECT b.symbol, min(b.date) AS first_date, max(b.date) AS last_date, count(DISTINCT b.date) AS bars,
       count(DISTINCT b.extracted_at) AS extractions, count(*) AS landed_rows,
       CAST(any_value(inc.incomplete_bars) AS BIGINT) AS incomplete_bars
FROM bar_extracts b JOIN inc ON inc.symbol = b.symbol GROUP BY b.symbol
"""

EXTRACTION_RUNS_SQL = f"""
WITH d AS (SELECT extracted_at, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM bar_extracts) GROUP BY extracted_at),
t AS (SELECT extracted_at, count(DISTINCT symbol) AS symbols, count(DISTINCT (symbol, date)) AS bars,
             min(date) AS first_date, max(date) AS last_date,
             count(DISTINCT (symbol, date)) FILTER (WHERE close IS NULL OR {_isnan('close')} OR volume IS NULL)
               AS incomplete_bars,
             count(*) AS n_rows
      FROM bar_extracts GROUP BY extracted_at)
SELECT t.extracted_at, t.symbols, t.bars, t.first_date, t.last_date, CAST(t.incomplete_bars AS BIGINT) AS incomplete_bars,
       CAST(t.n_rows - d.n_distinct AS BIGINT) AS repeated_rows
FROM t JOIN d USING (extracted_at)
"""

TREND_CROSSOVERS_SQL = f"""
WITH {_indicators('(' + LATEST_BARS_SQL + ')', 'symbol')},
t AS (SELECT symbol, date, ma_5, ma_10, CASE WHEN ma_5 > ma_10 THEN 'Bullish' ELSE 'Bearish' END AS trend FROM ind),
p AS (SELECT *, lag(trend) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM t)
SELECT symbol, date, trend, ma_5, ma_10 FROM p WHERE prev IS NOT NULL AND prev <> trend
"""

TOP_PERFORMERS_DAILY_SQL = f"""
WITH {_indicators('(' + LATEST_BARS_SQL + ')', 'symbol')},
cal AS (SELECT DISTINCT CAST(date AS DATE) AS as_of FROM ind)
SELECT c.as_of, i.symbol, avg(i.daily_return) AS avg_return, avg(i.volatility) AS avg_volatility,
       max(i.close) AS max_price, min(i.close) AS min_price, CAST(sum(i.volume) AS BIGINT) AS total_volume
FROM cal c JOIN ind i ON CAST(i.date AS DATE) BETWEEN c.as_of - 30 AND c.as_of
GROUP BY c.as_of, i.symbol
"""

STALE_INDICATORS_SQL = f"""
WITH {_indicators('(' + LATEST_BARS_SQL + ')', 'symbol')},
j AS (SELECT m.id, m.symbol, m.date,
        {", ".join(f"{_fin('m.' + c)} AS s_{c}, ind.{c} AS r_{c}" for c in
                   ("daily_return", "volatility", "price_range", "price_range_pct", "ma_5", "ma_10"))}
      FROM market_bars m JOIN ind ON m.symbol = ind.symbol AND m.date = ind.date),
d AS (SELECT id, symbol, date, list_filter([{", ".join(
    f"CASE WHEN (s_{c} IS NULL) <> (r_{c} IS NULL) OR abs(s_{c} - r_{c}) > 1e-6 * greatest(abs(s_{c}), abs(r_{c})) "
    f"THEN '{c}' END" for c in ("daily_return", "volatility", "price_range", "price_range_pct", "ma_5", "ma_10"))}],
    lambda x: x IS NOT NULL) AS differing FROM j)
SELECT * FROM d WHERE len(differing) > 0
"""

MONTHLY_RETURNS_SQL = f"""
WITH {_indicators('(' + LATEST_BARS_SQL + ')', 'symbol')},
per AS (SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month,
               arg_min(close, date) AS first_close, arg_max(close, date) AS last_close,
               count(*) AS bars, CAST(sum(volume) AS BIGINT) AS total_volume
        FROM ind GROUP BY symbol, CAST(date_trunc('month', date) AS DATE))
SELECT symbol, month, first_close, last_close, bars, total_volume,
       CASE WHEN lag(last_close) OVER (PARTITION BY symbol ORDER BY month) <> 0
            THEN last_close / lag(last_close) OVER (PARTITION BY symbol ORDER BY month) - 1 END AS monthly_return
FROM per
"""

VOLUME_SPIKES_SQL = f"""
WITH {_indicators('(' + LATEST_BARS_SQL + ')', 'symbol')},
v AS (SELECT symbol, date, close, volume,
             avg(volume) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS avg_prior_volume,
             count(volume) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS n
      FROM ind)
SELECT symbol, date, close, volume, avg_prior_volume, volume / avg_prior_volume AS volume_ratio
FROM v WHERE n = 20 AND volume > avg_prior_volume * 3.0
"""

SYMBOL_FRESHNESS_SQL = """
WITH s AS (SELECT symbol, max(date) AS last_bar_date, max(extracted_at) AS last_extracted_at
           FROM bar_extracts WHERE extracted_at <= TIMESTAMP '2025-01-02 00:00:00' GROUP BY symbol)
SELECT symbol, last_bar_date, last_extracted_at,
       CAST(DATE '2025-01-02' - CAST(last_bar_date AS DATE) AS INTEGER) AS bar_age_days,
       CAST(DATE '2025-01-02' - CAST(last_extracted_at AS DATE) AS INTEGER) AS extraction_age_days,
       (DATE '2025-01-02' - CAST(last_bar_date AS DATE)) > 3 AS stale
FROM s
"""

TREND_BACKTEST_SQL = f"""
WITH {_indicators('(' + LATEST_BARS_SQL + ')', 'symbol')},
s AS (SELECT symbol, date, coalesce(lag(ma_5) OVER w > lag(ma_10) OVER w, false) AS held,
             CASE WHEN lag(close) OVER w <> 0 THEN close / lag(close) OVER w ELSE 1 END AS factor
      FROM ind WINDOW w AS (PARTITION BY symbol ORDER BY date)),
g AS (SELECT *, product(CASE WHEN held THEN factor ELSE 1 END) OVER (PARTITION BY symbol ORDER BY date) AS growth FROM s),
l AS (SELECT *, growth / max(growth) OVER (PARTITION BY symbol ORDER BY date) AS level FROM g)
SELECT symbol, count(*) AS bars, count(*) FILTER (WHERE held) AS bars_held, product(factor) AS hold_growth,
       product(CASE WHEN held THEN factor ELSE 1 END) AS trend_growth, min(level) AS trend_low
FROM l GROUP BY symbol
"""

MARKET_BETA_SQL = f"""
WITH {_indicators('(' + LATEST_BARS_SQL + ')', 'symbol')},
m AS (SELECT symbol, daily_return AS r, avg(daily_return) OVER (PARTITION BY date) AS m FROM ind WHERE daily_return IS NOT NULL)
SELECT symbol, count(*) AS returns, CASE WHEN count(*) > 1 AND min(m) < max(m) THEN covar_samp(r, m) / var_samp(m) END AS beta,
       CASE WHEN count(*) > 1 AND min(m) < max(m) AND min(r) < max(r) THEN corr(r, m) END AS correlation
FROM m GROUP BY symbol
"""

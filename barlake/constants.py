"""Fixed values the jobs must reproduce exactly: labels, messages, tags, windows and horizons."""

# Trend labels: short average strictly above the long one, otherwise (ties and NULLs included).
TREND_UP = "Bullish"
TREND_DOWN = "Bearish"

# Indicator windows, in bars: moving averages, and the returns behind the volatility.
MA_SHORT_BARS = 5
MA_LONG_BARS = 10
VOLATILITY_BARS = 5
# Stored bars prepended per symbol when a batch is transformed with its history.
WARMUP_BARS = 9

# Horizon of the daily_summary and top_performers views, in days.
VIEW_DAYS = 30
# Longest symbol the stored bar table accepts.
SYMBOL_MAX_LENGTH = 10

# Intake reject reasons, the receipt message and the source tag of stored intake rows.
MALFORMED_JSON = "Malformed JSON"
MISSING_REQUIRED = "Missing required fields: name, email"
EMAIL_NOT_STRING = "email is not a string"
RECEIPT_MESSAGE = "Data received"
INTAKE_SOURCE = "webhook"

# Sync: the source tag of pulled rows, the status given to a falsy one, the pull interval.
SYNC_SOURCE = "api"
DEFAULT_STATUS = "active"
SYNC_INTERVAL_HOURS = 6

# Workflow history kept, in hours; backup snapshots kept; rows per JDBC insert page.
HISTORY_MAX_AGE_HOURS = 336
SNAPSHOTS_KEPT = 7
JDBC_PAGE_ROWS = 1000

# Snapshot folder name: prefix plus the run time as yyyyMMdd_HHmmss.
SNAPSHOT_PREFIX = "market_data_"

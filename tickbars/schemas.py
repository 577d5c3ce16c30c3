"""Column lists and schemas of the layers: landed record, raw table, clean ticks, bars, fact."""

from __future__ import annotations

# Fields of one provider record as landed, in the raw table's order.
RECORD_FIELDS = ["symbol", "timestamp", "open", "high", "low", "close", "volume"]
PRICE_FIELDS = ["open", "high", "low", "close"]

RECORD_DDL = (
    "symbol string, timestamp timestamp, open double, high double, low double, "
    "close double, volume bigint"
)
RAW_DDL = RECORD_DDL + ", _ingested_at timestamp, _source_file string"
RAW_COLUMNS = RECORD_FIELDS + ["_ingested_at", "_source_file"]

CLEAN_COLUMNS = [
    "symbol", "tick_at", "open_price", "high_price", "low_price", "close_price",
    "volume", "_ingested_at", "_source_file",
]
CLEAN_PRICE_COLUMNS = ["open_price", "high_price", "low_price", "close_price"]

BAR_COLUMNS = [
    "symbol", "trade_date", "open_price", "high_price", "low_price", "close_price",
    "total_volume", "tick_count", "intraday_return_pct",
]
FACT_COLUMNS = BAR_COLUMNS + ["close_price_7d_avg"]
FACT_DDL = (
    "symbol string, trade_date date, open_price decimal(38,9), high_price decimal(38,9), low_price decimal(38,9), "
    "close_price decimal(38,9), total_volume bigint, tick_count bigint, intraday_return_pct decimal(38,9), "
    "close_price_7d_avg decimal(38,9)"
)

# Exact prices: NUMERIC with nine decimal places.
PRICE_TYPE = "decimal(38,9)"

-- Keyed raw rows with NaN or infinite prices.
WITH k AS (
  SELECT *, list_filter([CASE WHEN isnan(open) OR isinf(open) THEN 'open' END, CASE WHEN isnan(high) OR isinf(high) THEN 'high' END,
                         CASE WHEN isnan(low) OR isinf(low) THEN 'low' END, CASE WHEN isnan(close) OR isinf(close) THEN 'close' END],
                        lambda x: x IS NOT NULL) AS bad_columns
  FROM raw_ticks WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT symbol, "timestamp", bad_columns, _ingested_at, _source_file FROM k WHERE len(bad_columns) > 0

-- Dates on which a symbol has fewer than half the ticks usual for that weekday.
WITH keyed AS (
  SELECT upper(regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS symbol,
         "timestamp" AS tick_at, open, high, low, close, volume, _ingested_at, _source_file
  FROM raw_ticks
  WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, tick_at
    ORDER BY _ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST, open DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM keyed
), clean AS (
  SELECT symbol, tick_at,
         CAST(CAST(open AS VARCHAR) AS DECIMAL(38,9)) AS open_price, CAST(CAST(high AS VARCHAR) AS DECIMAL(38,9)) AS high_price,
         CAST(CAST(low AS VARCHAR) AS DECIMAL(38,9)) AS low_price, CAST(CAST(close AS VARCHAR) AS DECIMAL(38,9)) AS close_price,
         volume, _ingested_at, _source_file
  FROM ranked WHERE rn = 1
), daily AS (
  SELECT symbol, CAST(timezone('UTC', tick_at) AS DATE) AS trade_date,
         first(open_price ORDER BY tick_at) AS open_price, max(high_price) AS high_price,
         min(low_price) AS low_price, first(close_price ORDER BY tick_at DESC) AS close_price,
         CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS tick_count
  FROM clean GROUP BY ALL
), expected AS (
  SELECT symbol, trade_date + days AS trade_date, avg(tick_count) AS usual_ticks
  FROM daily CROSS JOIN (VALUES (7), (14), (21), (28)) AS earlier(days)
  GROUP BY ALL HAVING count(*) >= 3
)
SELECT symbol, e.trade_date, coalesce(tick_count, 0) AS ticks, usual_ticks
FROM expected e LEFT JOIN daily d USING (symbol, trade_date)
WHERE e.trade_date <= (SELECT max(trade_date) FROM daily) AND coalesce(tick_count, 0) < usual_ticks / 2

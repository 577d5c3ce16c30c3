-- Bars that differ between the fact as of 2025-07-01 and as of 2025-10-01.
WITH keyed1 AS (
  SELECT upper(regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS symbol,
         "timestamp" AS tick_at, open, high, low, close, volume, _ingested_at, _source_file
  FROM raw_ticks
  WHERE (_ingested_at IS NULL OR _ingested_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00') AND symbol IS NOT NULL AND "timestamp" IS NOT NULL
), ranked1 AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, tick_at
    ORDER BY _ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST, open DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM keyed1
), clean1 AS (
  SELECT symbol, tick_at,
         CAST(CAST(open AS VARCHAR) AS DECIMAL(38,9)) AS open_price, CAST(CAST(high AS VARCHAR) AS DECIMAL(38,9)) AS high_price,
         CAST(CAST(low AS VARCHAR) AS DECIMAL(38,9)) AS low_price, CAST(CAST(close AS VARCHAR) AS DECIMAL(38,9)) AS close_price,
         volume, _ingested_at, _source_file
  FROM ranked1 WHERE rn = 1
), daily1 AS (
  SELECT symbol, CAST(timezone('UTC', tick_at) AS DATE) AS trade_date,
         first(open_price ORDER BY tick_at) AS open_price, max(high_price) AS high_price,
         min(low_price) AS low_price, first(close_price ORDER BY tick_at DESC) AS close_price,
         CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS tick_count
  FROM clean1 GROUP BY ALL
), scaled1 AS (
  SELECT *, CAST((close_price - open_price) * 1000000000 AS HUGEINT) AS n_i,
         NULLIF(CAST(open_price * 1000000000 AS HUGEINT), 0) AS d_i
  FROM daily1
), bars1 AS (
  SELECT symbol, trade_date, open_price, high_price, low_price, close_price, total_volume, tick_count,
         CAST(sign(n_i) * sign(d_i) * ((2 * abs(n_i) * 1000000000 + abs(d_i)) // (2 * abs(d_i))) AS DECIMAL(38,0)) * 0.000000001 AS intraday_return_pct
  FROM scaled1
), framed1 AS (
  SELECT b.*,
         CAST(sum(close_price) OVER w * 1000000000 AS HUGEINT) AS n7,
         NULLIF(count(close_price) OVER w, 0) * 1000000000 AS d7
  FROM bars1 b
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
), fact1 AS (
  SELECT symbol, trade_date, open_price, high_price, low_price, close_price, total_volume, tick_count,
         intraday_return_pct, CAST(sign(n7) * sign(d7) * ((2 * abs(n7) * 1000000000 + abs(d7)) // (2 * abs(d7))) AS DECIMAL(38,0)) * 0.000000001 AS close_price_7d_avg
  FROM framed1
)
, keyed2 AS (
  SELECT upper(regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS symbol,
         "timestamp" AS tick_at, open, high, low, close, volume, _ingested_at, _source_file
  FROM raw_ticks
  WHERE (_ingested_at IS NULL OR _ingested_at <= TIMESTAMPTZ '2025-10-01 00:00:00+00') AND symbol IS NOT NULL AND "timestamp" IS NOT NULL
), ranked2 AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, tick_at
    ORDER BY _ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST, open DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM keyed2
), clean2 AS (
  SELECT symbol, tick_at,
         CAST(CAST(open AS VARCHAR) AS DECIMAL(38,9)) AS open_price, CAST(CAST(high AS VARCHAR) AS DECIMAL(38,9)) AS high_price,
         CAST(CAST(low AS VARCHAR) AS DECIMAL(38,9)) AS low_price, CAST(CAST(close AS VARCHAR) AS DECIMAL(38,9)) AS close_price,
         volume, _ingested_at, _source_file
  FROM ranked2 WHERE rn = 1
), daily2 AS (
  SELECT symbol, CAST(timezone('UTC', tick_at) AS DATE) AS trade_date,
         first(open_price ORDER BY tick_at) AS open_price, max(high_price) AS high_price,
         min(low_price) AS low_price, first(close_price ORDER BY tick_at DESC) AS close_price,
         CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS tick_count
  FROM clean2 GROUP BY ALL
), scaled2 AS (
  SELECT *, CAST((close_price - open_price) * 1000000000 AS HUGEINT) AS n_i,
         NULLIF(CAST(open_price * 1000000000 AS HUGEINT), 0) AS d_i
  FROM daily2
), bars2 AS (
  SELECT symbol, trade_date, open_price, high_price, low_price, close_price, total_volume, tick_count,
         CAST(sign(n_i) * sign(d_i) * ((2 * abs(n_i) * 1000000000 + abs(d_i)) // (2 * abs(d_i))) AS DECIMAL(38,0)) * 0.000000001 AS intraday_return_pct
  FROM scaled2
), framed2 AS (
  SELECT b.*,
         CAST(sum(close_price) OVER w * 1000000000 AS HUGEINT) AS n7,
         NULLIF(count(close_price) OVER w, 0) * 1000000000 AS d7
  FROM bars2 b
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
), fact2 AS (
  SELECT symbol, trade_date, open_price, high_price, low_price, close_price, total_volume, tick_count,
         intraday_return_pct, CAST(sign(n7) * sign(d7) * ((2 * abs(n7) * 1000000000 + abs(d7)) // (2 * abs(d7))) AS DECIMAL(38,0)) * 0.000000001 AS close_price_7d_avg
  FROM framed2
)
SELECT coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.trade_date, b.trade_date) AS trade_date,
       CASE WHEN a.symbol IS NULL THEN 'added' WHEN b.symbol IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.close_price AS old_close, b.close_price AS new_close, a.close_price_7d_avg AS old_avg, b.close_price_7d_avg AS new_avg
FROM fact1 a FULL OUTER JOIN fact2 b ON a.symbol = b.symbol AND a.trade_date = b.trade_date
WHERE a.symbol IS NULL OR b.symbol IS NULL
   OR a.open_price IS DISTINCT FROM b.open_price OR a.high_price IS DISTINCT FROM b.high_price
   OR a.low_price IS DISTINCT FROM b.low_price OR a.close_price IS DISTINCT FROM b.close_price
   OR a.total_volume IS DISTINCT FROM b.total_volume OR a.tick_count IS DISTINCT FROM b.tick_count
   OR a.intraday_return_pct IS DISTINCT FROM b.intraday_return_pct OR a.close_price_7d_avg IS DISTINCT FROM b.close_price_7d_avg

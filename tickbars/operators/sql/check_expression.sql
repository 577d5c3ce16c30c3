-- Fact rows whose high is below the low.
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
), scaled AS (
  SELECT *, CAST((close_price - open_price) * 1000000000 AS HUGEINT) AS n_i,
         NULLIF(CAST(open_price * 1000000000 AS HUGEINT), 0) AS d_i
  FROM daily
), bars AS (
  SELECT symbol, trade_date, open_price, high_price, low_price, close_price, total_volume, tick_count,
         CAST(sign(n_i) * sign(d_i) * ((2 * abs(n_i) * 1000000000 + abs(d_i)) // (2 * abs(d_i))) AS DECIMAL(38,0)) * 0.000000001 AS intraday_return_pct
  FROM scaled
), framed AS (
  SELECT b.*,
         CAST(sum(close_price) OVER w * 1000000000 AS HUGEINT) AS n7,
         NULLIF(count(close_price) OVER w, 0) * 1000000000 AS d7
  FROM bars b
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
), fact AS (
  SELECT symbol, trade_date, open_price, high_price, low_price, close_price, total_volume, tick_count,
         intraday_return_pct, CAST(sign(n7) * sign(d7) * ((2 * abs(n7) * 1000000000 + abs(d7)) // (2 * abs(d7))) AS DECIMAL(38,0)) * 0.000000001 AS close_price_7d_avg
  FROM framed
)
SELECT symbol, trade_date, high_price, low_price FROM fact WHERE high_price < low_price

-- Bars and means changed by ticks loaded after the bar's first load.
WITH keyed_f AS (
  SELECT upper(regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS symbol,
         "timestamp" AS tick_at, open, high, low, close, volume, _ingested_at, _source_file
  FROM raw_ticks
  WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
), ranked_f AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, tick_at
    ORDER BY _ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST, open DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM keyed_f
), clean_f AS (
  SELECT symbol, tick_at,
         CAST(CAST(open AS VARCHAR) AS DECIMAL(38,9)) AS open_price, CAST(CAST(high AS VARCHAR) AS DECIMAL(38,9)) AS high_price,
         CAST(CAST(low AS VARCHAR) AS DECIMAL(38,9)) AS low_price, CAST(CAST(close AS VARCHAR) AS DECIMAL(38,9)) AS close_price,
         volume, _ingested_at, _source_file
  FROM ranked_f WHERE rn = 1
), daily_f AS (
  SELECT symbol, CAST(timezone('UTC', tick_at) AS DATE) AS trade_date,
         first(open_price ORDER BY tick_at) AS open_price, max(high_price) AS high_price,
         min(low_price) AS low_price, first(close_price ORDER BY tick_at DESC) AS close_price,
         CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS tick_count
  FROM clean_f GROUP BY ALL
), scaled_f AS (
  SELECT *, CAST((close_price - open_price) * 1000000000 AS HUGEINT) AS n_i,
         NULLIF(CAST(open_price * 1000000000 AS HUGEINT), 0) AS d_i
  FROM daily_f
), bars_f AS (
  SELECT symbol, trade_date, open_price, high_price, low_price, close_price, total_volume, tick_count,
         CAST(sign(n_i) * sign(d_i) * ((2 * abs(n_i) * 1000000000 + abs(d_i)) // (2 * abs(d_i))) AS DECIMAL(38,0)) * 0.000000001 AS intraday_return_pct
  FROM scaled_f
), framed_f AS (
  SELECT b.*,
         CAST(sum(close_price) OVER w * 1000000000 AS HUGEINT) AS n7,
         NULLIF(count(close_price) OVER w, 0) * 1000000000 AS d7
  FROM bars_f b
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
), fact_f AS (
  SELECT symbol, trade_date, open_price, high_price, low_price, close_price, total_volume, tick_count,
         intraday_return_pct, CAST(sign(n7) * sign(d7) * ((2 * abs(n7) * 1000000000 + abs(d7)) // (2 * abs(d7))) AS DECIMAL(38,0)) * 0.000000001 AS close_price_7d_avg
  FROM framed_f
), raw_early AS (
  SELECT r.* FROM raw_ticks r
  JOIN (SELECT symbol AS s, CAST(timezone('UTC', tick_at) AS DATE) AS d, min(_ingested_at) AS fl FROM clean_f GROUP BY 1, 2) f
    ON f.s = upper(regexp_replace(r.symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AND f.d = CAST(timezone('UTC', r."timestamp") AS DATE)
  WHERE r.symbol IS NOT NULL AND r."timestamp" IS NOT NULL AND (r._ingested_at IS NULL OR r._ingested_at <= f.fl)
)
, keyed_e AS (
  SELECT upper(regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS symbol,
         "timestamp" AS tick_at, open, high, low, close, volume, _ingested_at, _source_file
  FROM raw_early
  WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
), ranked_e AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, tick_at
    ORDER BY _ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST, open DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM keyed_e
), clean_e AS (
  SELECT symbol, tick_at,
         CAST(CAST(open AS VARCHAR) AS DECIMAL(38,9)) AS open_price, CAST(CAST(high AS VARCHAR) AS DECIMAL(38,9)) AS high_price,
         CAST(CAST(low AS VARCHAR) AS DECIMAL(38,9)) AS low_price, CAST(CAST(close AS VARCHAR) AS DECIMAL(38,9)) AS close_price,
         volume, _ingested_at, _source_file
  FROM ranked_e WHERE rn = 1
), daily_e AS (
  SELECT symbol, CAST(timezone('UTC', tick_at) AS DATE) AS trade_date,
         first(open_price ORDER BY tick_at) AS open_price, max(high_price) AS high_price,
         min(low_price) AS low_price, first(close_price ORDER BY tick_at DESC) AS close_price,
         CAST(sum(volume) AS BIGINT) AS total_volume, count(*) AS tick_count
  FROM clean_e GROUP BY ALL
), scaled_e AS (
  SELECT *, CAST((close_price - open_price) * 1000000000 AS HUGEINT) AS n_i,
         NULLIF(CAST(open_price * 1000000000 AS HUGEINT), 0) AS d_i
  FROM daily_e
), bars_e AS (
  SELECT symbol, trade_date, open_price, high_price, low_price, close_price, total_volume, tick_count,
         CAST(sign(n_i) * sign(d_i) * ((2 * abs(n_i) * 1000000000 + abs(d_i)) // (2 * abs(d_i))) AS DECIMAL(38,0)) * 0.000000001 AS intraday_return_pct
  FROM scaled_e
), framed_e AS (
  SELECT b.*,
         CAST(sum(close_price) OVER w * 1000000000 AS HUGEINT) AS n7,
         NULLIF(count(close_price) OVER w, 0) * 1000000000 AS d7
  FROM bars_e b
  WINDOW w AS (PARTITION BY symbol ORDER BY trade_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
), fact_e AS (
  SELECT symbol, trade_date, open_price, high_price, low_price, close_price, total_volume, tick_count,
         intraday_return_pct, CAST(sign(n7) * sign(d7) * ((2 * abs(n7) * 1000000000 + abs(d7)) // (2 * abs(d7))) AS DECIMAL(38,0)) * 0.000000001 AS close_price_7d_avg
  FROM framed_e
)
SELECT f.symbol, f.trade_date,
       (e.symbol IS NULL OR f.open_price IS DISTINCT FROM e.open_price OR f.high_price IS DISTINCT FROM e.high_price
        OR f.low_price IS DISTINCT FROM e.low_price OR f.close_price IS DISTINCT FROM e.close_price
        OR f.total_volume IS DISTINCT FROM e.total_volume OR f.tick_count IS DISTINCT FROM e.tick_count
        OR f.intraday_return_pct IS DISTINCT FROM e.intraday_return_pct) AS bar_changed,
       (e.symbol IS NULL OR f.close_price_7d_avg IS DISTINCT FROM e.close_price_7d_avg) AS avg_changed
FROM fact_f f LEFT JOIN fact_e e ON f.symbol = e.symbol AND f.trade_date = e.trade_date
WHERE bar_changed OR avg_changed

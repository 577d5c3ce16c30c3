-- Clean ticks whose close is not strictly positive.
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
)
SELECT * FROM clean WHERE close_price <= 0

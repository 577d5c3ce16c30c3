-- Latest raw row per (normalized symbol, timestamp), values left as doubles.
WITH keyed AS (
  SELECT upper(regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS symbol,
         "timestamp", open, high, low, close, volume, _ingested_at, _source_file
  FROM raw_ticks WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, "timestamp"
    ORDER BY _ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST, open DESC NULLS LAST,
             high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM keyed
)
SELECT symbol, "timestamp", open, high, low, close, volume, _ingested_at, _source_file FROM ranked WHERE rn = 1

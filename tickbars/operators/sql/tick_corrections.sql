-- Ticks whose values changed between loads.
WITH keyed AS (
  SELECT upper(regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS symbol, "timestamp", open, high, low, close, volume, _ingested_at, _source_file
  FROM raw_ticks WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL AND _ingested_at IS NOT NULL
), per_key AS (
  SELECT symbol, "timestamp", count(DISTINCT (open, high, low, close, volume)) AS variants,
         count(DISTINCT _ingested_at) AS loads
  FROM keyed GROUP BY ALL
), first_row AS (
  SELECT symbol, "timestamp", close AS first_close, volume AS first_volume,
         row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY _ingested_at ASC, _source_file DESC NULLS LAST,
           open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM keyed
), last_row AS (
  SELECT symbol, "timestamp", close AS latest_close, volume AS latest_volume,
         row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY _ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM keyed
)
SELECT p.symbol, p."timestamp" AS tick_at, loads, first_close, latest_close, first_volume, latest_volume
FROM per_key p JOIN first_row f ON f.symbol = p.symbol AND f."timestamp" = p."timestamp" AND f.rn = 1
JOIN last_row l ON l.symbol = p.symbol AND l."timestamp" = p."timestamp" AND l.rn = 1
WHERE variants >= 2

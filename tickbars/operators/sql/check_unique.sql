-- Repeated raw keys, as stored and after normalization.
WITH keyed AS (
  SELECT symbol, "timestamp" AS tick_at FROM raw_ticks WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT 'raw' AS form, symbol, tick_at, count(*) AS occurrences FROM keyed GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'normalized', upper(regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), tick_at, count(*) FROM keyed GROUP BY ALL HAVING count(*) > 1

-- Duplication per load file: exact repeats, keyed rows, superseded rows.
WITH t AS (
  SELECT symbol, "timestamp", open, high, low, close, volume, _ingested_at, _source_file, count(*) AS n
  FROM raw_ticks GROUP BY ALL
), per_file AS (
  SELECT _source_file, sum(n) AS rows, sum(n - 1) AS exact_repeats,
         sum(CASE WHEN symbol IS NOT NULL AND "timestamp" IS NOT NULL THEN n ELSE 0 END) AS keyed_rows
  FROM t GROUP BY 1
), keyed AS (
  SELECT upper(regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS symbol, "timestamp", open, high, low, close, volume, _ingested_at, _source_file
  FROM raw_ticks WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
), ranked AS (
  SELECT _source_file, row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY _ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) AS rn FROM keyed
), wins AS (
  SELECT _source_file, count(*) AS wins FROM ranked WHERE rn = 1 GROUP BY 1
)
SELECT p._source_file, rows, exact_repeats, keyed_rows, keyed_rows - coalesce(wins, 0) AS superseded
FROM per_file p LEFT JOIN wins w ON p._source_file IS NOT DISTINCT FROM w._source_file

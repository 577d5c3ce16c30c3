-- Raw rows that lose deduplication, next to the winner's load time.
WITH keyed AS (
  SELECT upper(regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS symbol, "timestamp", open, high, low, close, volume, _ingested_at, _source_file
  FROM raw_ticks WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER w AS rn,
         first_value(_ingested_at) OVER w AS w_ing, first_value(open) OVER w AS w_open, first_value(high) OVER w AS w_high,
         first_value(low) OVER w AS w_low, first_value(close) OVER w AS w_close, first_value(volume) OVER w AS w_volume
  FROM keyed
  WINDOW w AS (PARTITION BY symbol, "timestamp" ORDER BY _ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT symbol, "timestamp" AS tick_at, _ingested_at, _source_file, w_ing AS winner_ingested_at,
       (open IS DISTINCT FROM w_open OR high IS DISTINCT FROM w_high OR low IS DISTINCT FROM w_low
        OR close IS DISTINCT FROM w_close OR volume IS DISTINCT FROM w_volume) AS values_differ
FROM ranked WHERE rn > 1

-- Normalized symbols with more than one raw spelling.
WITH s AS (
  SELECT symbol AS raw_symbol, upper(regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS symbol, count(*) AS rows FROM raw_ticks WHERE symbol IS NOT NULL GROUP BY 1
)
SELECT symbol, count(*) AS spellings, sum(rows) AS rows, sum(CASE WHEN raw_symbol = symbol THEN rows ELSE 0 END) AS exact_rows
FROM s GROUP BY 1 HAVING count(*) > 1

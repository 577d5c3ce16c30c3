-- Each distinct raw spelling with its normalized symbol and row count.
SELECT symbol AS raw_symbol,
       upper(regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS symbol,
       count(*) AS rows
FROM raw_ticks WHERE symbol IS NOT NULL GROUP BY 1

-- Keyed raw rows in the clean schema, without deduplication.
SELECT upper(regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS symbol,
       "timestamp" AS tick_at,
       CAST(CAST(open AS VARCHAR) AS DECIMAL(38,9)) AS open_price, CAST(CAST(high AS VARCHAR) AS DECIMAL(38,9)) AS high_price,
       CAST(CAST(low AS VARCHAR) AS DECIMAL(38,9)) AS low_price, CAST(CAST(close AS VARCHAR) AS DECIMAL(38,9)) AS close_price,
       volume, _ingested_at, _source_file
FROM raw_ticks WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL

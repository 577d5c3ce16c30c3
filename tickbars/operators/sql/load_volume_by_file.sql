-- Per load file: rows, loads, load and tick ranges, symbols.
SELECT _source_file, count(*) AS rows, count(DISTINCT _ingested_at) AS loads,
       min(_ingested_at) AS first_load, max(_ingested_at) AS last_load,
       min("timestamp") AS min_tick, max("timestamp") AS max_tick,
       count(DISTINCT upper(regexp_replace(symbol, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'))) AS symbols
FROM raw_ticks GROUP BY 1

-- Raw rows dropped for a NULL key, with the reason.
SELECT CASE WHEN symbol IS NULL AND "timestamp" IS NULL THEN 'null_both'
            WHEN symbol IS NULL THEN 'null_symbol' ELSE 'null_timestamp' END AS reason,
       symbol, "timestamp", close, _ingested_at, _source_file
FROM raw_ticks WHERE symbol IS NULL OR "timestamp" IS NULL

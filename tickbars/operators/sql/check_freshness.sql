-- Freshness grade of the newest load, thirty hours after it.
WITH n AS (SELECT max(_ingested_at) AS newest_load FROM raw_ticks),
a AS (SELECT newest_load + INTERVAL 30 HOURS AS as_of, newest_load FROM n),
g AS (SELECT *, epoch_us(as_of) - epoch_us(newest_load) AS age_us FROM a)
SELECT as_of, newest_load, CAST(trunc(age_us / 1000000) AS BIGINT) AS age_seconds,
       CASE WHEN newest_load IS NULL OR age_us > 48 * 3600000000 THEN 'error'
            WHEN age_us > 26 * 3600000000 THEN 'warn' ELSE 'pass' END AS status
FROM g

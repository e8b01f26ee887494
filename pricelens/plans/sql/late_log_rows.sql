-- Arrival lag of log rows per UTC day of event time.
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_log),
l AS (SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day,
             (epoch_us(logged_at) - epoch_us(fetched_at)) / 1e6 AS lag FROM a)
SELECT day, count(*)::BIGINT AS rows, count_if(lag > 3600)::BIGINT AS late_1h,
       count_if(lag > 86400)::BIGINT AS late_1d, max(lag) AS max_lag_s
FROM l GROUP BY day

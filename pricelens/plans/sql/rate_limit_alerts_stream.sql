-- Ten-minute windows where more than 10% of at least 20 attempts were throttled.
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_log),
w AS (SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start, count(*)::BIGINT AS attempts,
             (count(*) FILTER (WHERE status = 429))::BIGINT AS throttled FROM a GROUP BY 1)
SELECT window_start, attempts, throttled, throttled / attempts AS share FROM w
WHERE attempts >= 20 AND throttled / attempts > 0.10

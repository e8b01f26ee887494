-- Attempts by outcome per hour of event time.
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_log)
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, fetched_at) + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS attempts,
       count_if(coalesce(status = 200 AND starts_with(lower(content_type), 'image/'), false))::BIGINT AS successes,
       (count(*) FILTER (WHERE status = 429))::BIGINT AS rate_limited, (count(*) FILTER (WHERE status IS NULL))::BIGINT AS no_response,
       (count(*) - count_if(coalesce(status = 200 AND starts_with(lower(content_type), 'image/'), false)))::BIGINT AS failures
FROM a GROUP BY 1, 2

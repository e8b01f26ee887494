-- Final per-product download state: the same rows as the batch outcomes.
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_log)
SELECT sample_id, count(*)::BIGINT AS attempts,
       bool_or(coalesce(status = 200 AND starts_with(lower(content_type), 'image/'), false)) AS succeeded,
       arg_max_null(status, (attempt, fetched_at, attempt_id)) AS last_status,
       (count(*) FILTER (WHERE status = 429))::BIGINT AS rate_limited,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM a GROUP BY sample_id

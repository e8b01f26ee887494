-- Every attempt once.
SELECT DISTINCT attempt_id, sample_id, url, attempt, status, content_type, bytes, elapsed_ms, fetched_at, logged_at,
       worker, error FROM fetch_log

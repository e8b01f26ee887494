-- Downloads, successes and success rate per split of the catalog.
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_log),
o AS (SELECT sample_id, bool_or(coalesce(status = 200 AND starts_with(lower(content_type), 'image/'), false)) AS ok
      FROM a GROUP BY sample_id),
p AS (SELECT DISTINCT ON (sample_id) sample_id, split FROM listings)
SELECT split, count(*)::BIGINT AS downloads, count_if(ok)::BIGINT AS successes,
       (count(*) - count_if(ok))::BIGINT AS failures, count_if(ok) / count(*) AS success_rate
FROM o LEFT JOIN p USING (sample_id) GROUP BY split

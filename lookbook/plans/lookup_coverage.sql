WITH asked AS (
  SELECT DISTINCT batch_id, TRY_CAST(t AS BIGINT) AS id FROM (SELECT batch_id, unnest(string_split(ids, ',')) AS t FROM quote_responses)
  WHERE TRY_CAST(t AS BIGINT) IS NOT NULL
), req AS (
  SELECT id, CAST(count(*) AS BIGINT) AS requested FROM asked GROUP BY id
), quoted AS (
  SELECT id, CAST(count(DISTINCT batch_id) AS BIGINT) AS quoted, max(requested_at) AS last_quoted
  FROM response_quotes WHERE status BETWEEN 200 AND 299 AND id IS NOT NULL GROUP BY id
)
SELECT coalesce(req.id, quoted.id) AS id, coalesce(requested, 0) AS requested, coalesce(quoted, 0) AS quoted, last_quoted
FROM req FULL OUTER JOIN quoted ON req.id = quoted.id

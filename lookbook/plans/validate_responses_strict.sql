WITH b AS (
  SELECT r.batch_id, r.status,
         r.batch_id IN (SELECT batch_id FROM response_quotes)
           OR coalesce(CASE WHEN json_valid(trim(r.body))
                            THEN json_type(trim(r.body)) = 'ARRAY' AND json_array_length(trim(r.body)) = 0 END, false) AS parses,
         r.batch_id IN (SELECT batch_id FROM response_quotes WHERE id IS NULL OR buy IS NULL OR sell IS NULL) AS missing
  FROM quote_responses r
)
SELECT batch_id, status, CASE WHEN status <> 200 THEN 'status' WHEN NOT parses THEN 'unparseable' ELSE 'missing_field' END AS reason
FROM b WHERE status <> 200 OR NOT parses OR missing

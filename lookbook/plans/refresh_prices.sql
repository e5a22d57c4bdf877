WITH q AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY requested_at DESC, batch_id DESC, pos DESC) AS rn
    FROM response_quotes WHERE status BETWEEN 200 AND 299 AND id IS NOT NULL
  ) WHERE rn = 1
)
SELECT c.id, q.buy, q.sell FROM candidate_ids c LEFT JOIN q USING (id)

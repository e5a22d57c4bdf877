WITH s AS (
  SELECT id, CAST(row_number() OVER (ORDER BY id) - 1 AS BIGINT) AS pos, count(*) OVER () AS n FROM candidate_ids
), p AS (
  SELECT *, n // (n // 100 + 1) AS q, n % (n // 100 + 1) AS r FROM s
)
SELECT pos, id, CAST(CASE WHEN pos < r * (q + 1) THEN pos // (q + 1) ELSE r + (pos - r * (q + 1)) // q END AS INTEGER) AS batch
FROM p

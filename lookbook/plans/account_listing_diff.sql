WITH u AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, kind ORDER BY fetched_at, body) AS first_rn,
            row_number() OVER (PARTITION BY account_id, kind ORDER BY fetched_at DESC, body DESC) AS last_rn,
            count(*) OVER (PARTITION BY account_id, kind) AS n
  FROM usable_listings
), f AS (SELECT account_id, kind, unnest(ids) AS id FROM u WHERE first_rn = 1 AND n >= 2),
   l AS (SELECT account_id, kind, unnest(ids) AS id FROM u WHERE last_rn = 1 AND n >= 2)
SELECT DISTINCT account_id, kind, id, 'gained' AS change FROM (SELECT * FROM l EXCEPT SELECT * FROM f)
UNION ALL
SELECT DISTINCT account_id, kind, id, 'lost' FROM (SELECT * FROM f EXCEPT SELECT * FROM l)

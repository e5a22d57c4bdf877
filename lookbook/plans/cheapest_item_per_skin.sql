WITH eq AS (
  SELECT * FROM catalogue WHERE type IN ('Armor', 'Weapon', 'Back') AND skin IS NOT NULL
), offers AS (
  SELECT eq.skin, eq.id, q.sell, q.buy,
         row_number() OVER (PARTITION BY eq.skin ORDER BY q.sell, eq.id) AS rn
  FROM eq JOIN current_quotes q ON q.item_id = eq.id
)
SELECT o.skin, o.id, o.sell, o.buy, CAST((SELECT count(*) FROM eq WHERE eq.skin = o.skin) AS BIGINT) AS items
FROM offers o WHERE rn = 1

WITH offers AS (
  SELECT c.skin, c.id, q.sell FROM catalogue c JOIN current_quotes q ON q.item_id = c.id
  WHERE c.type IN ('Armor', 'Weapon', 'Back') AND c.skin IS NOT NULL
), w AS (
  SELECT * FROM offers o WHERE sell = (SELECT min(sell) FROM offers o2 WHERE o2.skin = o.skin)
)
SELECT skin, id, sell, CAST(count(*) OVER (PARTITION BY skin) AS BIGINT) AS tied FROM w

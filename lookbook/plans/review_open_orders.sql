WITH looks AS (
  SELECT id, type = 'MiniPet' AS mini, CASE type WHEN 'MiniPet' THEN id ELSE skin END AS look
  FROM catalogue WHERE type = 'MiniPet' OR (type IN ('Armor', 'Weapon', 'Back') AND skin IS NOT NULL)
), owned AS (
  SELECT account_id, false AS mini, skinid AS look FROM owned_skins UNION SELECT account_id, true, miniid FROM owned_minis
), cheapest AS (
  SELECT mini, look, arg_min(id, (sell, id)) AS id, min(sell) AS sell
  FROM looks JOIN current_quotes ON item_id = id WHERE sell_qty > 0 GROUP BY ALL
), placed AS (
  SELECT order_id, account_id, item_id, price, mini, look FROM buy_orders JOIN looks ON id = item_id
)
SELECT order_id, account_id, item_id, price, c.id, c.sell,
       CASE WHEN EXISTS (SELECT 1 FROM owned o WHERE o.account_id = p.account_id AND o.mini = p.mini AND o.look = p.look) THEN 'owned'
            WHEN EXISTS (SELECT 1 FROM placed o WHERE o.account_id = p.account_id AND o.mini = p.mini AND o.look = p.look
                         AND (o.price > p.price OR (o.price = p.price AND o.order_id < p.order_id))) THEN 'repeated'
            WHEN c.sell <= price THEN 'buy now' ELSE 'keep' END AS advice
FROM placed p LEFT JOIN cheapest c USING (mini, look)

WITH looks AS (
  SELECT account_id, id, kind, skin, CASE kind WHEN 'skin' THEN skin ELSE id END AS look FROM candidates
), wanted AS (
  SELECT account_id, kind, look, row_number() OVER (PARTITION BY kind, look ORDER BY account_id) AS rank
  FROM (SELECT DISTINCT account_id, kind, look FROM looks)
), offers AS (
  SELECT kind, look, id, skin, sell, sum(sell_qty) OVER (PARTITION BY kind, look ORDER BY sell, id) AS last, sell_qty
  FROM (SELECT DISTINCT kind, look, id, skin FROM looks) JOIN current_quotes q ON q.item_id = id WHERE sell_qty > 0
)
SELECT account_id, id, kind, skin, sell FROM wanted JOIN offers USING (kind, look) WHERE rank > last - sell_qty AND rank <= last

WITH d AS (
  SELECT DISTINCT * FROM quote_records WHERE sell_price IS NOT NULL
), j AS (
  SELECT c.skin, CAST(d.observed_at AT TIME ZONE 'UTC' AS DATE) AS day, d.item_id, d.sell_price
  FROM d JOIN catalogue c ON c.id = d.item_id WHERE c.skin IS NOT NULL
), f AS (
  SELECT skin, day, sell_price AS floor_sell, item_id AS floor_item FROM (
    SELECT *, row_number() OVER (PARTITION BY skin, day ORDER BY sell_price, item_id) AS rn FROM j
  ) WHERE rn = 1
)
SELECT f.skin, f.day, f.floor_sell, f.floor_item, CAST(count(DISTINCT j.item_id) AS BIGINT) AS items_quoted
FROM f JOIN j USING (skin, day)
GROUP BY f.skin, f.day, f.floor_sell, f.floor_item

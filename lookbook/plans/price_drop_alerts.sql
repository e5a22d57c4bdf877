WITH d AS (
  SELECT DISTINCT * FROM quote_records WHERE sell_price IS NOT NULL
), l AS (
  SELECT item_id, observed_at, ingested_at, sell_price,
         lag(sell_price) OVER (PARTITION BY item_id ORDER BY observed_at, ingested_at, sell_price) AS prev_sell
  FROM d
)
SELECT item_id, observed_at, ingested_at, prev_sell, sell_price AS sell, 1 - sell_price / prev_sell AS drop
FROM l WHERE prev_sell > 0 AND sell_price <= 0.7 * prev_sell

WITH d AS (
  SELECT DISTINCT *, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day FROM quote_records WHERE sell_price > 0
), m AS (
  SELECT item_id, day, median(sell_price) AS median_sell FROM d GROUP BY item_id, day
)
SELECT d.item_id, d.observed_at, d.ingested_at, d.sell_price AS sell, m.median_sell, d.sell_price / m.median_sell AS ratio
FROM d JOIN m USING (item_id, day)
WHERE d.sell_price > 3 * m.median_sell OR d.sell_price < m.median_sell / 3

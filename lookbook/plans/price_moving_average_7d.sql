WITH d AS (
  SELECT DISTINCT * FROM quote_records WHERE sell_price IS NOT NULL
), c AS (
  SELECT item_id, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day, sell_price AS close FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, CAST(observed_at AT TIME ZONE 'UTC' AS DATE)
                                 ORDER BY observed_at DESC, ingested_at DESC, sell_price) AS rn FROM d
  ) WHERE rn = 1
)
SELECT a.item_id, a.day, avg(b.close) AS ma7, CAST(count(*) AS INTEGER) AS days_used
FROM c a JOIN c b ON a.item_id = b.item_id AND b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.item_id, a.day

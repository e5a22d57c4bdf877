WITH d AS (
  SELECT DISTINCT * FROM quote_records WHERE sell_price IS NOT NULL
), r AS (
  SELECT *, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day,
         row_number() OVER (PARTITION BY item_id, CAST(observed_at AT TIME ZONE 'UTC' AS DATE)
                            ORDER BY observed_at DESC, ingested_at DESC, sell_price) AS rn
  FROM d
)
SELECT item_id, day, CAST(count(*) AS BIGINT) AS quotes, min(sell_price) AS low_sell, max(sell_price) AS high_sell,
       avg(sell_price) AS avg_sell, max(sell_price) FILTER (WHERE rn = 1) AS last_sell
FROM r GROUP BY item_id, day

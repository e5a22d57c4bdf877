WITH d AS (
  SELECT DISTINCT * FROM quote_records WHERE sell_price IS NOT NULL
), c AS (
  SELECT item_id, CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day, sell_price AS close FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, CAST(observed_at AT TIME ZONE 'UTC' AS DATE)
                                 ORDER BY observed_at DESC, ingested_at DESC, sell_price) AS rn FROM d
  ) WHERE rn = 1
), l AS (
  SELECT *, lag(day) OVER (PARTITION BY item_id ORDER BY day) AS prev_day,
            lag(close) OVER (PARTITION BY item_id ORDER BY day) AS prev_close FROM c
)
SELECT item_id, day, close, prev_day, prev_close, close - prev_close AS change,
       CASE WHEN prev_close <> 0 THEN (close - prev_close) / prev_close END AS pct_change
FROM l

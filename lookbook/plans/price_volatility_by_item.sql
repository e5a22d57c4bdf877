WITH d AS (
  SELECT DISTINCT * FROM quote_records WHERE sell_price IS NOT NULL
), c AS (
  SELECT item_id, sell_price AS close FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, CAST(observed_at AT TIME ZONE 'UTC' AS DATE)
                                 ORDER BY observed_at DESC, ingested_at DESC, sell_price) AS rn FROM d
  ) WHERE rn = 1
)
SELECT item_id, CAST(count(*) AS BIGINT) AS days, avg(close) AS mean_close, stddev_samp(close) AS stddev_close,
       CASE WHEN avg(close) <> 0 THEN stddev_samp(close) / avg(close) END AS cv
FROM c GROUP BY item_id HAVING count(*) >= 2

WITH answers AS (
  SELECT batch_id, pos, id, requested_at, sell FROM response_quotes WHERE status BETWEEN 200 AND 299
), matched AS (
  SELECT batch_id, pos, arg_min((sell_price, observed_at), (-epoch_us(observed_at), -epoch_us(ingested_at), sell_price, buy_price)) AS feed
  FROM answers JOIN quote_records ON item_id = id AND observed_at <= requested_at
  WHERE buy_price IS NOT NULL AND sell_price IS NOT NULL GROUP BY ALL
)
SELECT a.*, feed[1] AS feed_sell, (epoch_us(requested_at) - epoch_us(feed[2])) / 3.6e9 AS age_hours,
       CASE WHEN feed[1] <> 0 THEN (sell - feed[1]) / feed[1]::DOUBLE END AS difference
FROM answers a LEFT JOIN matched USING (batch_id, pos)

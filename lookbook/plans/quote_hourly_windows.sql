SELECT item_id, time_bucket(INTERVAL 1 HOUR, observed_at) AS window_start, CAST(count(*) AS BIGINT) AS quotes,
       min(sell_price) AS min_sell, max(buy_price) AS max_buy
FROM quote_records GROUP BY 1, 2

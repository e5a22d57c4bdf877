SELECT account_id, item_id, CAST(count(*) AS BIGINT) AS orders, min(price) AS min_price, max(price) AS max_price,
       min(created) AS first_created, max(created) AS last_created
FROM buy_orders GROUP BY account_id, item_id HAVING count(*) > 1

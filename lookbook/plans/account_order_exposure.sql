SELECT account_id, CAST(count(*) AS BIGINT) AS orders, CAST(count(DISTINCT item_id) AS BIGINT) AS items,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(price * quantity) AS BIGINT) AS committed, min(created) AS oldest
FROM buy_orders GROUP BY account_id

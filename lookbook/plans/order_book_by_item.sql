SELECT item_id, CAST(count(*) AS BIGINT) AS orders, CAST(count(DISTINCT account_id) AS BIGINT) AS accounts,
       CAST(sum(quantity) AS BIGINT) AS units, max(price) AS max_bid, min(price) AS min_bid,
       CAST(sum(price * quantity) AS BIGINT) AS committed
FROM buy_orders GROUP BY item_id

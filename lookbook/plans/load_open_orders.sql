SELECT account_id, item_id AS itemid, CAST(count(*) AS BIGINT) AS orders FROM buy_orders GROUP BY account_id, item_id

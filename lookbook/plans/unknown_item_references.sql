SELECT 'quote_records' AS source, item_id, CAST(count(*) AS BIGINT) AS rows FROM quote_records
WHERE item_id NOT IN (SELECT id FROM catalogue) GROUP BY item_id
UNION ALL SELECT 'buy_orders', item_id, CAST(count(*) AS BIGINT) FROM buy_orders
WHERE item_id NOT IN (SELECT id FROM catalogue) GROUP BY item_id
UNION ALL SELECT 'mini_defs', item_id, CAST(count(*) AS BIGINT) FROM mini_defs
WHERE item_id NOT IN (SELECT id FROM catalogue) GROUP BY item_id

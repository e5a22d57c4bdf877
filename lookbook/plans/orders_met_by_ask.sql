SELECT order_id, any_value(account_id) AS account_id, any_value(item_id) AS item_id, any_value(price) AS price,
       min(observed_at) AS met_at, arg_min(sell_price, (observed_at, sell_price)) AS sell,
       (epoch_us(min(observed_at)) - epoch_us(any_value(created))) / 3.6e9 AS hours_open
FROM buy_orders JOIN quote_records USING (item_id)
WHERE sell_qty > 0 AND sell_price <= price AND observed_at >= created
GROUP BY order_id

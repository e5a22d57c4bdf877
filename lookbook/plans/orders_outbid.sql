SELECT b.order_id, b.account_id, b.item_id, b.price, q.buy AS market_buy, q.buy - b.price AS gap
FROM buy_orders b JOIN current_quotes q USING (item_id) WHERE q.buy > b.price

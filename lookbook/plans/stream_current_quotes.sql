SELECT item_id, buy, sell, buy_qty, sell_qty, observed_at FROM current_quotes

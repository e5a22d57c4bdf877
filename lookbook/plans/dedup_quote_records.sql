SELECT DISTINCT item_id, buy_price, buy_qty, sell_price, sell_qty, whitelisted, observed_at, ingested_at FROM quote_records

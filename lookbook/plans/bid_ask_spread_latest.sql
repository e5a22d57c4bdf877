SELECT item_id, buy, sell, sell - buy AS spread, CASE WHEN sell <> 0 THEN (sell - buy) / sell END AS spread_ratio
FROM current_quotes

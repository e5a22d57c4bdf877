SELECT k.skin, CAST(count(DISTINCT k.account_id) AS BIGINT) AS accounts, min(q.sell) AS cheapest_sell
FROM candidates k LEFT JOIN current_quotes q ON q.item_id = k.id
WHERE k.kind = 'skin'
GROUP BY k.skin

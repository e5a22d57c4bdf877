SELECT a.account_id,
       CAST(count(l.id) FILTER (WHERE l.type <> 'MiniPet') AS BIGINT) AS skin_lines,
       CAST(count(l.id) FILTER (WHERE l.type = 'MiniPet') AS BIGINT) AS mini_lines,
       CAST(coalesce(sum(l.sell) FILTER (WHERE l.type <> 'MiniPet'), 0) AS BIGINT) AS skin_sell,
       CAST(coalesce(sum(l.sell) FILTER (WHERE l.type = 'MiniPet'), 0) AS BIGINT) AS mini_sell,
       CAST(coalesce(sum(l.sell), 0) AS BIGINT) AS total_sell,
       CAST(coalesce(sum(l.buy), 0) AS BIGINT) AS total_buy
FROM accounts a LEFT JOIN default_lines l USING (account_id)
GROUP BY a.account_id

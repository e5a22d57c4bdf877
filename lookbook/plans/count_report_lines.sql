SELECT account_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE type <> 'MiniPet') AS BIGINT) AS skin_lines,
       CAST(count(*) FILTER (WHERE type = 'MiniPet') AS BIGINT) AS mini_lines
FROM default_lines GROUP BY account_id

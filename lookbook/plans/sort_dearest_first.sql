SELECT CAST(row_number() OVER (ORDER BY q.sell DESC, c.id) AS BIGINT) AS position, c.id, q.sell
FROM catalogue c JOIN current_quotes q ON q.item_id = c.id
WHERE c.type IN ('Armor', 'Back', 'Weapon', 'MiniPet') AND q.sell <= 30000

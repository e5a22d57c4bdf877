SELECT id, name, type, details.type AS subtype, rarity, default_skin AS skin, chat_link AS chat,
       coalesce(list_has_any(flags, ['AccountBound', 'SoulbindOnAcquire']), false) AS notrade, fetched_at, fetch_batch
FROM item_records

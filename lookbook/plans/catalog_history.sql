WITH d AS (
  SELECT DISTINCT * FROM item_records
  WHERE id IS NOT NULL AND name IS NOT NULL AND type IS NOT NULL AND rarity IS NOT NULL AND flags IS NOT NULL
), l AS (
  SELECT *, lag(struct_pack(name := name, type := type, rarity := rarity, subtype := details.type,
                            skin := default_skin, chat := chat_link, flags := flags))
              OVER (PARTITION BY id ORDER BY fetched_at, fetch_batch) AS prev,
            struct_pack(name := name, type := type, rarity := rarity, subtype := details.type,
                        skin := default_skin, chat := chat_link, flags := flags) AS cur
  FROM d
), v AS (
  SELECT * FROM l WHERE prev IS NULL OR prev IS DISTINCT FROM cur
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY fetched_at, fetch_batch) AS INTEGER) AS version,
       name, type, details.type AS subtype, rarity, default_skin AS skin, chat_link AS chat,
       fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at, fetch_batch) AS valid_to,
       lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at, fetch_batch) IS NULL AS is_current
FROM v

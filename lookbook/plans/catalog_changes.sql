WITH d AS (
  SELECT DISTINCT * FROM item_records
  WHERE id IS NOT NULL AND name IS NOT NULL AND type IS NOT NULL AND rarity IS NOT NULL AND flags IS NOT NULL
), r AS (
  SELECT id, fetched_at, name, rarity, CAST(default_skin AS VARCHAR) AS default_skin, CAST(to_json(flags) AS VARCHAR) AS flags,
         row_number() OVER (PARTITION BY id ORDER BY fetched_at, fetch_batch) AS n
  FROM d
), p AS (
  SELECT cur.id, cur.fetched_at, prev.name AS o_name, cur.name AS n_name, prev.rarity AS o_rarity, cur.rarity AS n_rarity,
         prev.default_skin AS o_skin, cur.default_skin AS n_skin, prev.flags AS o_flags, cur.flags AS n_flags
  FROM r cur JOIN r prev ON prev.id = cur.id AND prev.n = cur.n - 1
)
SELECT id, 'name' AS attribute, o_name AS old_value, n_name AS new_value, fetched_at AS changed_at FROM p WHERE o_name IS DISTINCT FROM n_name
UNION ALL SELECT id, 'rarity', o_rarity, n_rarity, fetched_at FROM p WHERE o_rarity IS DISTINCT FROM n_rarity
UNION ALL SELECT id, 'default_skin', o_skin, n_skin, fetched_at FROM p WHERE o_skin IS DISTINCT FROM n_skin
UNION ALL SELECT id, 'flags', o_flags, n_flags, fetched_at FROM p WHERE o_flags IS DISTINCT FROM n_flags

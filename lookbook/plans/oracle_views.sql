-- Shared DuckDB views used by the reference SQL of the plans.
-- valid catalogue records, latest per id
CREATE OR REPLACE TEMP VIEW catalogue AS
SELECT id, name, type, details.type AS subtype, rarity, default_skin AS skin, chat_link AS chat,
       coalesce(list_has_any(flags, ['AccountBound', 'SoulbindOnAcquire']), false) AS notrade
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_batch DESC) AS rn
  FROM item_records
  WHERE id IS NOT NULL AND name IS NOT NULL AND type IS NOT NULL AND rarity IS NOT NULL AND flags IS NOT NULL
) WHERE rn = 1;

-- listings whose body is exactly a JSON array of integers
CREATE OR REPLACE TEMP VIEW usable_listings AS
SELECT account_id, kind, fetched_at, body,
       list_transform(json_extract(trim(body), '$[*]'), lambda x: CAST(x AS BIGINT)) AS ids
FROM wardrobe_listings
WHERE status = 200 AND coalesce(CASE WHEN json_valid(trim(body)) THEN
        json_type(trim(body)) = 'ARRAY'
        AND coalesce(list_bool_and(list_transform(json_extract(trim(body), '$[*]'),
                                                  lambda x: json_type(x) IN ('BIGINT', 'UBIGINT'))), true) END, false);

CREATE OR REPLACE TEMP VIEW latest_listings AS
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, kind ORDER BY fetched_at DESC, body) AS rn
  FROM usable_listings
) WHERE rn = 1;

CREATE OR REPLACE TEMP VIEW owned_skins AS
SELECT DISTINCT account_id, unnest(ids) AS skinid FROM latest_listings WHERE kind = 'skins';

CREATE OR REPLACE TEMP VIEW owned_minis AS
SELECT DISTINCT l.account_id, d.item_id AS miniid
FROM (SELECT account_id, unnest(ids) AS mini_id FROM latest_listings WHERE kind = 'minis') l
JOIN mini_defs d USING (mini_id);

CREATE OR REPLACE TEMP VIEW accounts AS SELECT DISTINCT account_id FROM wardrobe_listings;

-- per account, every item it could still unlock
CREATE OR REPLACE TEMP VIEW candidates AS
SELECT a.account_id, c.id, 'skin' AS kind, c.skin
FROM accounts a, catalogue c
WHERE c.type IN ('Armor', 'Weapon', 'Back') AND c.skin IS NOT NULL
  AND c.skin NOT IN (SELECT skinid FROM owned_skins o WHERE o.account_id = a.account_id AND skinid IS NOT NULL)
  AND c.skin NOT IN (SELECT c2.skin FROM buy_orders b JOIN catalogue c2 ON c2.id = b.item_id
                     WHERE b.account_id = a.account_id AND c2.skin IS NOT NULL)
UNION ALL
SELECT a.account_id, c.id, 'mini' AS kind, c.skin
FROM accounts a, catalogue c
WHERE c.type = 'MiniPet'
  AND c.id NOT IN (SELECT miniid FROM owned_minis o WHERE o.account_id = a.account_id)
  AND c.id NOT IN (SELECT item_id FROM buy_orders b WHERE b.account_id = a.account_id);

-- each item's current quote
CREATE OR REPLACE TEMP VIEW current_quotes AS
SELECT item_id, buy_price AS buy, sell_price AS sell, buy_qty, sell_qty, observed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id
                               ORDER BY observed_at DESC, ingested_at DESC, sell_price, buy_price) AS rn
  FROM quote_records WHERE buy_price IS NOT NULL AND sell_price IS NOT NULL
) WHERE rn = 1;

-- default report lines in copper, brute force over candidates and quotes
CREATE OR REPLACE TEMP VIEW default_lines AS
WITH offers AS (
  SELECT k.account_id, c.id, c.name, c.type, c.subtype, c.rarity, c.skin, c.chat, q.buy, q.sell
  FROM candidates k JOIN catalogue c ON c.id = k.id JOIN current_quotes q ON q.item_id = k.id
  WHERE c.type IN ('Armor', 'Back', 'Weapon', 'MiniPet')
), winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, skin ORDER BY sell, id) AS rn
    FROM offers WHERE type <> 'MiniPet'
  ) WHERE rn = 1
), lines AS (
  SELECT * FROM winners UNION ALL SELECT * FROM offers WHERE type = 'MiniPet'
)
SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY sell NULLS FIRST, id) AS INTEGER) AS position
FROM lines;

-- per runnable request, its report lines in copper, brute force over candidates and quotes
CREATE OR REPLACE TEMP VIEW request_lines AS
WITH req AS (
  SELECT * FROM report_requests WHERE NOT (max_buy IS NOT NULL AND max_sell IS NOT NULL)
), offers AS (
  SELECT r.request_id, r.style, c.id, c.name, c.type, c.subtype, c.rarity, c.skin, c.chat, q.buy, q.sell,
         CASE WHEN r.max_buy IS NOT NULL THEN q.buy ELSE q.sell END AS active
  FROM req r
  JOIN candidates k ON k.account_id = r.account_id
  JOIN catalogue c ON c.id = k.id
  JOIN current_quotes q ON q.item_id = k.id
  WHERE list_contains(string_split(r.types, ','), c.type)
    AND (r.rarities IS NULL OR r.rarities = '' OR list_contains(string_split(r.rarities, ','), c.rarity))
    AND (r.max_buy IS NULL OR q.buy <= r.max_buy)
    AND (r.max_sell IS NULL OR q.sell <= r.max_sell)
), lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, skin ORDER BY active, id) AS rn
    FROM offers WHERE type <> 'MiniPet'
  ) WHERE rn = 1
  UNION ALL
  SELECT * FROM offers WHERE type = 'MiniPet'
)
SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY active, id) AS INTEGER) AS position FROM lines;

-- quote objects of every response whose body is a JSON array of objects
CREATE OR REPLACE TEMP VIEW response_quotes AS
WITH ok AS (
  SELECT batch_id, requested_at, status, json_extract(trim(body), '$[*]') AS elems
  FROM quote_responses
  WHERE coalesce(CASE WHEN json_valid(trim(body)) THEN
          json_type(trim(body)) = 'ARRAY'
          AND coalesce(list_bool_and(list_transform(json_extract(trim(body), '$[*]'), lambda e: json_type(e) = 'OBJECT')), true)
        END, false)
), x AS (
  SELECT batch_id, requested_at, status, CAST(generate_subscripts(elems, 1) - 1 AS INTEGER) AS pos, unnest(elems) AS e FROM ok
)
SELECT batch_id, requested_at, status, pos,
       CAST(json_extract(e, '$.id') AS BIGINT) AS id,
       CAST(json_extract(e, '$.whitelisted') AS BOOLEAN) AS whitelisted,
       CAST(json_extract(e, '$.buys.quantity') AS BIGINT) AS buy_quantity,
       CAST(json_extract(e, '$.buys.unit_price') AS BIGINT) AS buy,
       CAST(json_extract(e, '$.sells.quantity') AS BIGINT) AS sell_quantity,
       CAST(json_extract(e, '$.sells.unit_price') AS BIGINT) AS sell
FROM x;

CREATE OR REPLACE TEMP VIEW candidate_ids AS SELECT DISTINCT id FROM candidates;

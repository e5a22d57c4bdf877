WITH ts AS (
  SELECT DISTINCT type, skin FROM catalogue WHERE type IN ('Armor', 'Weapon', 'Back') AND skin IS NOT NULL
), grid AS (
  SELECT a.account_id, t.type FROM accounts a, (VALUES ('Armor'), ('Weapon'), ('Back')) t(type)
)
SELECT g.account_id, g.type,
       CAST((SELECT count(*) FROM ts WHERE ts.type = g.type) AS BIGINT) AS total_skins,
       CAST((SELECT count(*) FROM ts JOIN owned_skins o ON o.skinid = ts.skin
             WHERE ts.type = g.type AND o.account_id = g.account_id) AS BIGINT) AS owned,
       CASE WHEN (SELECT count(*) FROM ts WHERE ts.type = g.type) > 0 THEN
         (SELECT count(*) FROM ts JOIN owned_skins o ON o.skinid = ts.skin
          WHERE ts.type = g.type AND o.account_id = g.account_id) / (SELECT count(*) FROM ts WHERE ts.type = g.type)
       END AS share
FROM grid g

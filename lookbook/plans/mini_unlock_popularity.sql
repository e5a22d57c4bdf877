WITH l AS (SELECT DISTINCT account_id, unnest(ids) AS mini_id FROM latest_listings WHERE kind = 'minis')
SELECT l.mini_id, CAST(count(DISTINCT l.account_id) AS BIGINT) AS accounts, any_value(d.item_id) IS NOT NULL AS known,
       any_value(d.item_id) AS item_id
FROM l LEFT JOIN mini_defs d USING (mini_id) GROUP BY l.mini_id

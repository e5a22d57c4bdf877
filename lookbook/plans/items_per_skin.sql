SELECT skin, CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT type) AS BIGINT) AS types,
       CAST(count(*) FILTER (WHERE notrade) AS BIGINT) AS untradeable, min(id) AS min_id
FROM catalogue WHERE skin IS NOT NULL GROUP BY skin

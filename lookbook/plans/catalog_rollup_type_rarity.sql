SELECT CAST(CASE grouping(type, rarity) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       type, rarity, CAST(count(*) AS BIGINT) AS items, CAST(count(skin) AS BIGINT) AS with_skin,
       CAST(count(*) FILTER (WHERE notrade) AS BIGINT) AS untradeable
FROM catalogue GROUP BY ROLLUP (type, rarity)

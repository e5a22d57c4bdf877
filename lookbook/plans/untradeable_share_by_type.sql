SELECT type, CAST(count(*) AS BIGINT) AS items, CAST(count(*) FILTER (WHERE notrade) AS BIGINT) AS untradeable,
       count(*) FILTER (WHERE notrade) / count(*) AS share
FROM catalogue GROUP BY type

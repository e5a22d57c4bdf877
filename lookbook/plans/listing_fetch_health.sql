WITH p AS (
  SELECT *, coalesce(CASE WHEN json_valid(trim(body)) THEN
              json_type(trim(body)) = 'ARRAY'
              AND coalesce(list_bool_and(list_transform(json_extract(trim(body), '$[*]'),
                                                        lambda x: json_type(x) IN ('BIGINT', 'UBIGINT'))), true) END, false) AS ok
  FROM wardrobe_listings
)
SELECT kind, status, CAST(count(*) AS BIGINT) AS fetches, CAST(count(DISTINCT account_id) AS BIGINT) AS accounts,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS parsed,
       CAST(coalesce(sum(CASE WHEN ok THEN json_array_length(trim(body)) END), 0) AS BIGINT) AS ids
FROM p GROUP BY kind, status

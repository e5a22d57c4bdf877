SELECT id, rule, records FROM (
  SELECT id, 'missing_name' AS rule, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS records FROM item_records GROUP BY id
  UNION ALL SELECT id, 'missing_type', CAST(count(*) FILTER (WHERE type IS NULL) AS BIGINT) FROM item_records GROUP BY id
  UNION ALL SELECT id, 'missing_rarity', CAST(count(*) FILTER (WHERE rarity IS NULL) AS BIGINT) FROM item_records GROUP BY id
  UNION ALL SELECT id, 'missing_flags', CAST(count(*) FILTER (WHERE flags IS NULL) AS BIGINT) FROM item_records GROUP BY id
  UNION ALL SELECT id, 'repeated_id', CAST(count(*) AS BIGINT) FROM item_records GROUP BY id HAVING count(*) > 1
) WHERE records > 0

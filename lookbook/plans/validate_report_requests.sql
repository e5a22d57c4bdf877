SELECT request_id, 'both_caps' AS rule FROM report_requests WHERE max_buy IS NOT NULL AND max_sell IS NOT NULL
UNION ALL SELECT request_id, 'negative_cap' FROM report_requests WHERE max_buy < 0 OR max_sell < 0
UNION ALL SELECT request_id, 'unknown_type' FROM report_requests
  WHERE NOT list_bool_and(list_transform(string_split(types, ','), lambda t: t IN ('Armor', 'Back', 'Weapon', 'MiniPet')))
UNION ALL SELECT request_id, 'unknown_style' FROM report_requests WHERE style NOT IN ('rounded', 'decimal', 'raw')

SELECT id, CAST(NULL AS BIGINT) AS buy, CAST(NULL AS BIGINT) AS sell FROM candidate_ids

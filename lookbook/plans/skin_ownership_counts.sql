SELECT skinid, CAST(count(DISTINCT account_id) AS BIGINT) AS accounts FROM owned_skins GROUP BY skinid

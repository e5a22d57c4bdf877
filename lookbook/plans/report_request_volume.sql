SELECT CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, style,
       CASE WHEN max_buy IS NOT NULL AND max_sell IS NOT NULL THEN 'both' WHEN max_buy IS NOT NULL THEN 'buy'
            WHEN max_sell IS NOT NULL THEN 'sell' ELSE 'none' END AS side,
       CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT account_id) AS BIGINT) AS accounts
FROM report_requests GROUP BY 1, 2, 3

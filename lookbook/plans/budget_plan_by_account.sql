WITH r AS (
  SELECT account_id, sum(sell) OVER (PARTITION BY account_id ORDER BY position) AS spent_so_far FROM default_lines
)
SELECT account_id, CAST(count(*) FILTER (WHERE spent_so_far <= 1000000) AS BIGINT) AS lines_bought,
       CAST(coalesce(max(spent_so_far) FILTER (WHERE spent_so_far <= 1000000), 0) AS BIGINT) AS spent,
       CAST(count(*) FILTER (WHERE spent_so_far > 1000000) AS BIGINT) AS remaining_lines
FROM r GROUP BY account_id

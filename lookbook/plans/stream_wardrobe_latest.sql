WITH f AS (
  SELECT account_id, kind, CAST(count(*) AS BIGINT) AS total FROM wardrobe_listings GROUP BY account_id, kind
), u AS (
  SELECT account_id, kind, CAST(count(*) AS BIGINT) AS usable FROM usable_listings GROUP BY account_id, kind
)
SELECT l.account_id, l.kind, l.fetched_at, CAST(len(l.ids) AS BIGINT) AS ids, f.total - u.usable AS failed_fetches
FROM latest_listings l JOIN f USING (account_id, kind) JOIN u USING (account_id, kind)

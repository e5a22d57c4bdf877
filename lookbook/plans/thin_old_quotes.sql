WITH feed AS (
  SELECT DISTINCT * FROM quote_records
), old AS (
  SELECT *, observed_at::DATE AS day FROM feed
  WHERE observed_at < '2026-06-01T00:00:00Z'::TIMESTAMPTZ AND buy_price IS NOT NULL AND sell_price IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id, day ORDER BY observed_at DESC, ingested_at DESC, sell_price, buy_price, sell_qty, buy_qty, whitelisted) AS last,
         row_number() OVER (PARTITION BY item_id, day ORDER BY sell_price, observed_at DESC, ingested_at DESC, buy_price, sell_qty, buy_qty, whitelisted) AS low,
         row_number() OVER (PARTITION BY item_id, day ORDER BY sell_price DESC, observed_at DESC, ingested_at DESC, buy_price, sell_qty, buy_qty, whitelisted) AS high
  FROM old
)
SELECT * FROM feed WHERE observed_at >= '2026-06-01T00:00:00Z'::TIMESTAMPTZ
UNION ALL
SELECT * EXCLUDE (day, last, low, high) FROM ranked WHERE last = 1 OR low = 1 OR high = 1

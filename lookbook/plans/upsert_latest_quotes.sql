WITH q AS (
  SELECT * FROM quote_records WHERE buy_price IS NOT NULL AND sell_price IS NOT NULL
), ranked AS (
  SELECT *, observed_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00' AS is_update,
         row_number() OVER (PARTITION BY item_id, observed_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00'
                            ORDER BY observed_at DESC, ingested_at DESC, sell_price, buy_price) AS rn
  FROM q
), top AS (
  SELECT * FROM ranked WHERE rn = 1
)
SELECT item_id, buy_price AS buy, sell_price AS sell, observed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY is_update DESC) AS pick FROM top
) WHERE pick = 1

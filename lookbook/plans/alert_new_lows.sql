WITH offers AS (
  SELECT account_id, kind, CASE kind WHEN 'skin' THEN skin ELSE candidates.id END AS look, candidates.id, sell_price AS sell,
         observed_at, observed_at >= '2026-06-24T00:00:00Z'::TIMESTAMPTZ AS recent
  FROM candidates JOIN quote_records ON item_id = candidates.id
  WHERE sell_qty > 0 AND sell_price IS NOT NULL
    AND observed_at >= '2026-03-26T00:00:00Z'::TIMESTAMPTZ AND observed_at < '2026-07-01T00:00:00Z'::TIMESTAMPTZ
)
SELECT account_id, kind, look, arg_min(id, (sell, id)) FILTER (recent) AS id, min(sell) FILTER (recent) AS sell,
       arg_min(observed_at, (sell, id, -epoch_us(observed_at))) FILTER (recent) AS seen_at,
       min(sell) FILTER (NOT recent) AS previous_low
FROM offers GROUP BY ALL HAVING min(sell) FILTER (recent) < min(sell) FILTER (NOT recent)

WITH starts AS (
  SELECT unnest(generate_series(DATE '2026-04-01', DATE '2026-06-24', INTERVAL 1 DAY))::DATE AS start
), asks AS (
  SELECT DISTINCT item_id, sell_price, observed_at::DATE AS day FROM quote_records WHERE sell_qty > 0 AND sell_price IS NOT NULL
), lows AS (
  SELECT item_id, start, min(sell_price) AS low FROM asks JOIN starts ON day BETWEEN start AND start + 6 GROUP BY ALL
), tried AS (
  SELECT b.item_id, b.low AS bid, count(DISTINCT l.start) AS days_met
  FROM lows b JOIN lows l ON l.item_id = b.item_id AND l.low <= b.low GROUP BY ALL
)
SELECT item_id, min(bid) AS bid, arg_min(days_met, bid) AS days_met, any_value(sell) AS sell
FROM tried LEFT JOIN current_quotes USING (item_id) WHERE days_met >= 68 GROUP BY item_id

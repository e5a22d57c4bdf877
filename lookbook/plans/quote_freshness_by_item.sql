SELECT item_id, max(observed_at) AS last_observed, CAST(count(*) AS BIGINT) AS quotes,
       (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(max(observed_at))) / 3600000000.0 AS age_hours
FROM quote_records GROUP BY item_id

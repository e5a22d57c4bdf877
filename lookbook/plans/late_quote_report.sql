SELECT CAST(observed_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(observed_at) > 3600000000) AS BIGINT) AS late_rows,
       CAST(max((epoch_us(ingested_at) - epoch_us(observed_at)) // 1000000) AS BIGINT) AS max_delay_seconds
FROM quote_records GROUP BY 1

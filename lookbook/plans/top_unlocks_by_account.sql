SELECT account_id, CAST(rank AS INTEGER) AS rank, id, sell FROM (
  SELECT account_id, id, sell, row_number() OVER (PARTITION BY account_id ORDER BY sell DESC, id) AS rank FROM default_lines
) WHERE rank <= 5

SELECT CAST(row_number() OVER (ORDER BY quotes DESC, item_id) AS INTEGER) AS rank, item_id, quotes FROM (
  SELECT item_id, CAST(count(*) AS BIGINT) AS quotes FROM quote_records GROUP BY item_id
) QUALIFY rank <= 20

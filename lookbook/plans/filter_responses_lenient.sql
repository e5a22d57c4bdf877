SELECT batch_id, requested_at, status, ids, body FROM quote_responses WHERE status BETWEEN 200 AND 299

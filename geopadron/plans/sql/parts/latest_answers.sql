SELECT * FROM logged_calls WHERE status = 'found' AND trim(query_text, ' ') != ''
QUALIFY row_number() OVER (PARTITION BY provider, query_text ORDER BY requested_at DESC, reply_id DESC) = 1

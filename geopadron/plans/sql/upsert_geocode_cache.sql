SELECT provider, query_text, status, if(status = 'found', lat, NULL) AS lat, if(status = 'found', lon, NULL) AS lon,
    reply_id, requested_at
FROM logged_calls SEMI JOIN providers USING (provider)
WHERE status != 'error' AND trim(query_text, ' ') != ''
QUALIFY row_number() OVER (
    PARTITION BY provider, query_text ORDER BY status = 'found' DESC, requested_at DESC, reply_id DESC) = 1

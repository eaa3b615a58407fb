-- How asking each provider for each logged text ends: at the first call that does not fail, or the third.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY provider, query_text ORDER BY requested_at, reply_id) AS calls
    FROM logged_calls
), tries AS (
    SELECT provider, query_text, calls::INTEGER AS calls, coalesce(status, 'miss') AS result, lat, lon
    FROM (SELECT provider, query_text, unnest([1, 2, 3]) AS calls FROM numbered WHERE numbered.calls = 1)
    LEFT JOIN numbered USING (provider, query_text, calls)
)
SELECT provider, query_text, result AS status, calls,
    if(result = 'found', lat, NULL) AS lat, if(result = 'found', lon, NULL) AS lon
FROM tries WHERE result != 'error' OR calls = 3
QUALIFY calls = min(calls) OVER (PARTITION BY provider, query_text)

SELECT provider, requested_at::DATE AS call_day, count(*) AS calls,
    count(*) FILTER (status = 'found') AS hits, count(*) FILTER (status = 'miss') AS misses,
    count(*) FILTER (status = 'error') AS failures,
    list(latency_ms ORDER BY latency_ms NULLS LAST)[(50 * count(latency_ms) + 99) // 100] AS p50_ms,
    list(latency_ms ORDER BY latency_ms NULLS LAST)[(95 * count(latency_ms) + 99) // 100] AS p95_ms
FROM logged_calls GROUP BY provider, call_day

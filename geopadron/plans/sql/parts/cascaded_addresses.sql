WITH asked AS (
    SELECT address, providers.provider, preference, coalesce(status, 'miss') AS result, coalesce(calls, 1) AS made,
        lat, lon
    FROM address_counts CROSS JOIN providers
    LEFT JOIN replayed_calls ON replayed_calls.provider = providers.provider AND query_text = lower(address)
), tried AS (
    SELECT * FROM asked
    QUALIFY count(*) FILTER (result = 'found') OVER (
        PARTITION BY address ORDER BY preference, provider ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
)
SELECT address,
    CASE WHEN bool_or(result = 'found') THEN 'found' WHEN bool_or(result = 'error') THEN 'error'
        ELSE 'miss' END AS status,
    max(provider) FILTER (result = 'found') AS provider, sum(made)::INTEGER AS calls, max(lat) AS lat, max(lon) AS lon
FROM tried GROUP BY address

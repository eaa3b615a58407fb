SELECT address, coalesce(status, 'miss') AS status, coalesce(calls, 1) AS calls, lat, lon, records
FROM address_counts LEFT JOIN replayed_calls ON provider = 'alfa' AND query_text = lower(address)

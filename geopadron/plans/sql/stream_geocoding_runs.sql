WITH gaps AS (
    SELECT *, epoch_us(requested_at) - lag(epoch_us(requested_at))
        OVER (PARTITION BY provider ORDER BY requested_at) AS gap
    FROM logged_calls
), runs AS (
    SELECT *, count(*) FILTER (gap > 300000000) OVER (PARTITION BY provider ORDER BY requested_at) AS run FROM gaps
)
SELECT provider, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS calls,
    count(*) FILTER (status = 'error') AS failures,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 < delay_seconds * (calls - 1) AS too_fast
FROM runs LEFT JOIN providers USING (provider) GROUP BY provider, run, delay_seconds

WITH coded AS (
    SELECT *, [run FOR run IN regexp_extract_all(query_text, '\d+') IF length(run) = 5][-1] AS code FROM latest_answers
), compared AS (
    SELECT *, count(*) OVER (PARTITION BY provider, lat, lon) AS stacked,
        median(lat) OVER (PARTITION BY code) AS centre_lat, median(lon) OVER (PARTITION BY code) AS centre_lon
    FROM coded
)
SELECT provider, query_text, reply_id, stacked,
    if(code IS NULL, NULL, great_circle(lat, lon, centre_lat, centre_lon)) AS distance_m
FROM compared WHERE stacked >= 5 OR distance_m > 2000

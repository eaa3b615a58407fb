WITH texts AS (
    SELECT *, list_distinct(string_split(match_key, ' ')) AS words,
        [word FOR word IN string_split(match_key, ' ') IF regexp_full_match(word, '\d{5}')][-1] AS code
    FROM (SELECT address, upper(normalized(address)) AS match_key FROM address_counts
          UNION ALL BY NAME SELECT gaz_id, match_key, lat, lon FROM keyed_entries)
), candidates AS (
    SELECT a.address, 'exact' AS status, e.gaz_id, 1::DOUBLE AS score, e.lat, e.lon
    FROM texts a JOIN texts e USING (match_key) WHERE a.gaz_id IS NULL AND e.gaz_id IS NOT NULL
    UNION ALL
    SELECT a.address, 'approximate', e.gaz_id,
        len(list_intersect(a.words, e.words)) / (len(a.words) + len(e.words) - len(list_intersect(a.words, e.words))),
        e.lat, e.lon
    FROM texts a JOIN texts e USING (code) WHERE a.gaz_id IS NULL AND e.gaz_id IS NOT NULL
), best AS (
    SELECT * FROM candidates WHERE score >= 0.8
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY status = 'exact' DESC, score DESC, gaz_id) = 1
)
SELECT address, coalesce(status, 'miss') AS status, gaz_id, score, lat, lon
FROM address_counts LEFT JOIN best USING (address)

WITH worded AS MATERIALIZED (
    SELECT doc_id, source, text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), starts AS (
    SELECT doc_id,
           unnest(range(1, len(words) - 1)) AS start,
           unnest(list_transform(range(1, len(words) - 1), lambda i: array_to_string(words[i:i + 2], ' '))) AS triple
    FROM worded
), repeated AS (
    SELECT doc_id, start FROM starts QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words FROM repeated, range(3) steps(step) GROUP BY doc_id
), lines AS MATERIALIZED (
    SELECT doc_id, source, md5(text) AS document, line,
           len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words,
           regexp_replace(lower(array_to_string(regexp_extract_all(line, '[^\x20\x09-\x0D]+'), ' ')), '[0-9]+', '0', 'g') AS plain
    FROM (SELECT *, unnest(string_split(text, chr(10))) AS line FROM documents)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), hosts AS (
    SELECT source, count(*) AS size FROM (SELECT DISTINCT source, text FROM documents) GROUP BY source
), counted AS (
    SELECT lines.*, size, count(DISTINCT document) OVER (PARTITION BY lines.source, plain) AS holders
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
), by_line AS (
    SELECT doc_id,
           count(*) - count(DISTINCT line) AS n_dup_lines,
           count(*) FILTER (holders > 20 OR holders >= 5 AND holders > 0.3 * size) AS removed_lines,
           sum(words) FILTER (holders > 20 OR holders >= 5 AND holders > 0.3 * size)::BIGINT AS removed_words
    FROM counted
    GROUP BY doc_id
), measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(removed_lines, 0) AS removed_lines,
           coalesce(removed_words, 0) AS removed_words
    FROM worded LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND removed_words <= 0.7::DOUBLE * n_words AS kept,
       removed_lines, removed_words,
       removed_words > 0.7::DOUBLE * n_words AS depleted
FROM measured

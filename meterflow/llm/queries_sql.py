"""Straightforward DuckDB SQL reference implementations of the queries with the same names."""

HOST_QUALITY = r"""
WITH split AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, [word, lead(word) OVER later, lead(word, 2) OVER later] AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) AS steps(step)
    GROUP BY doc_id
), judged AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.n_repeat_words, 0) AS n_repeated,
           n_words < 50 OR 100 * n_repeated > 50 * n_words AS base_failed,
           base_failed OR 10 * n_symbols > n_words OR 10 * n_dup_lines > 3 * len(lines)
               OR 2 * len(regexp_extract_all(text, '[A-Z]')) > len(regexp_extract_all(text, '[A-Za-z]|[^\x00-\x7F]'))
               AS failed
    FROM split LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT host, count(*) AS n, count(*) FILTER (failed) AS failures FROM judged WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT avg(failures / n) AS mean,
           (var_pop(failures / n) / (mean * (1 - mean)) - avg(1 / n)) / (1 - avg(1 / n)) AS correlation,
           if(isfinite(correlation) AND correlation > 0, least(greatest(1 / correlation - 1, 2), 1000), 1000) AS weight
    FROM hosts
), rates AS (
    SELECT host, (failures + mean * weight) / (n + weight) AS rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeated AS n_repeat_words, base_failed,
       NOT base_failed AND coalesce(rate <= 0.5, true) AS kept,
       host, rate AS host_failure_rate, coalesce(rate > 0.5, false) AS host_blocked
FROM judged LEFT JOIN rates USING (host)
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
               AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT pairs.doc_id, other
    FROM (
        SELECT a.doc_id, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY ALL
    ) pairs
    JOIN sizes a ON a.doc_id = pairs.doc_id
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n + b.n - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, other FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n AS n_shingles,
       (SELECT min(reached) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

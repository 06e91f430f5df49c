"""Brute-force DuckDB reference queries that return the same rows as some of the corpus queries."""

RULE_VERDICTS_SQL = r"""
WITH split AS (
    SELECT doc_id,
           coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_text || ' ' || lead(word, 2) OVER in_text AS phrase
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT inside) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS inside FROM repeated) GROUP BY doc_id
), commonest AS (
    SELECT doc_id, max(n) AS n
    FROM (SELECT doc_id, count(*) AS n FROM placed GROUP BY doc_id, word) GROUP BY doc_id
), measured AS (
    SELECT split.*,
           len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words,
           coalesce(commonest.n, 0) AS top_word_count
    FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN commonest USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed
           AND word_chars BETWEEN 3 * n_words AND 15 * n_words
           AND 100 * n_symbols <= 10 * n_words
           AND 100 * len(regexp_extract_all(text, '[A-Z]')) <= 40 * word_chars
           AND 100 * len([1 FOR word IN words IF NOT regexp_matches(word, '[A-Za-z]|[^\x00-\x7F]')]) <= 30 * n_words
           AND 100 * top_word_count <= 30 * n_words
           AND 100 * n_dup_lines <= 50 * len(lines)
           AND 100 * len([1 FOR line IN lines IF regexp_matches(line, '^\s*[-*•]\s')]) <= 90 * len(lines)
           AND 100 * len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)\s*$')]) <= 50 * len(lines) AS kept
FROM measured
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER (PARTITION BY doc_id ORDER BY place)) AS shingle
    FROM placed QUALIFY place < n_words OR n_words = 1
), sized AS (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(origin) AS component_id,
       min(origin) = doc_id AS kept
FROM reached
GROUP BY doc_id
"""

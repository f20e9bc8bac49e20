"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

EXACT_DUPLICATE_GROUPS = f"""
WITH digests AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), '{_UPPER}', '{_UPPER.lower()}')) AS text_sha256 FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, text_sha256
FROM digests WINDOW copies AS (PARTITION BY text_sha256)"""

QUALITY_FILTER_RESULTS = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(source, '') AS host, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM words WINDOW text AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1), range(3) t(step)
    GROUP BY row_no
), lines AS (
    SELECT *, lower(regexp_replace(line, '[^\pL\pM]+', '', 'g')) AS letters
    FROM (SELECT row_no, host, md5(text) AS digest, unnest(string_split(text, chr(10))) AS line FROM docs)
), lettered AS (
    FROM lines WHERE regexp_matches(line, '\pL')
), frequent AS (
    SELECT host, letters
    FROM (SELECT host, letters, count(DISTINCT digest) AS n FROM lettered GROUP BY ALL)
    JOIN (SELECT host, count(DISTINCT digest) AS on_host FROM lettered GROUP BY ALL) USING (host)
    WHERE n > 100 OR (n >= 5 AND n > 0.01::DOUBLE * on_host)
), losses AS (
    SELECT row_no, count(*) AS n_lines, sum(length(line))::BIGINT AS chars
    FROM lettered JOIN frequent USING (host, letters) GROUP BY row_no
), doubled AS (
    SELECT row_no, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY row_no
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND NOT depleted AS kept, n_removed_lines, removed_chars, depleted
FROM (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(words) < 50 OR 100 * coalesce(n_repeat_words, 0) > 50 * len(words) AS base_failed,
           coalesce(n_lines, 0) AS n_removed_lines, coalesce(chars, 0) AS removed_chars,
           coalesce(length(text) - chars < greatest(100, 0.3::DOUBLE * length(text)), false) AS depleted
    FROM docs LEFT JOIN repeats USING (row_no) LEFT JOIN losses USING (row_no) LEFT JOIN doubled USING (row_no)
)"""

"""DuckDB SQL reference implementations of selected queries, used in tests.

They are written for clarity, not scale, and assume that IDs are unique.
"""

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS = f"""
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), places AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM places p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

_TOKENIZE_SQL = rf"""
    regexp_extract_all(translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
"""

BENCHMARK_OVERLAP = f"""
WITH items AS (
    SELECT item_id, {_TOKENIZE_SQL} AS words, least(len(words), 10) AS width FROM benchmark
), item_windows AS (
    SELECT item_id, width,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS ngram
    FROM items WHERE width > 0
), docs AS (
    SELECT doc_id, {_TOKENIZE_SQL} AS words FROM documents
), doc_words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), doc_windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width
    FROM doc_words
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + d.width)) AS hit
    FROM doc_windows d JOIN item_windows i ON d.width = i.width AND ahead[1:d.width] = ngram
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS names
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(names, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

SHARED_LINES = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), {_LOWERCASE_TRANSLATE_ARGS}) AS key
    FROM lines
), shared AS (
    SELECT key, count(DISTINCT doc_id) AS docs FROM keyed WHERE key <> '' GROUP BY key
    HAVING docs >= 10
)
SELECT doc_id, count(*) AS n_lines, count(docs) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (docs IS NULL), ''))
           AS kept_sha256,
       coalesce(max(docs), 0) AS max_line_docs
FROM keyed LEFT JOIN shared USING (key)
GROUP BY doc_id
"""

# The columns of `quality_verdicts` that don't depend on the fitted references.
QUALITY_BASE_COUNTS = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^ \t-\r]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^ \t-\r]')]
               AS lines
    FROM documents
), doc_words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS eight
    FROM doc_words
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(eight) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_covered
    FROM repeated, range(8) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[ \t-\r]', '', 'g')) AS word_chars,
       length(regexp_replace(whole, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)
"""

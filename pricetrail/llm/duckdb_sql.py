"""DuckDB equivalents of the training-data queries that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
    row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT node, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT node, concat_ws(' ', word, lead(word, 1) OVER onward,
        lead(word, 2) OVER onward, lead(word, 3) OVER onward) AS shingle
    FROM placed WINDOW onward AS (PARTITION BY node ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)
), sizes AS (
    SELECT node, count(*) AS size FROM shingles GROUP BY node
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.node <> b.node
    JOIN sizes x ON x.node = a.node JOIN sizes y ON y.node = b.node
    GROUP BY a.node, b.node, x.size, y.size
    HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))
), reached(node, doc_id) AS (
    SELECT node, doc_id FROM worded
    UNION SELECT other, doc_id FROM reached JOIN links USING (node)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles,
    (SELECT min(doc_id) FROM reached WHERE reached.node = worded.node) AS component_id,
    (SELECT count(*) FROM links WHERE links.node = worded.node) AS n_links
FROM worded LEFT JOIN sizes USING (node)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        coalesce(replace(replace(replace(replace(
            nullif(url, ''), ' ', '%20'), chr(9), '%09'), chr(13), '%0D'), chr(10), '%0A'),
            'about:blank') AS uri
    FROM (SELECT page_id, url, html FROM pages)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY payload ORDER BY page_id NULLS LAST, uri) AS rank,
        min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda digit:
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[substr(bits, 5 * digit + 1, 5)::BIT::INT + 1]), '')
        AS payload_digest,
    if(rank = 1, 'response', 'revisit') AS record_type, if(rank = 1, NULL, first_id) AS refers_to,
    uri AS url, true AS digest_matches
FROM ranked
"""

QUALITY_FILTER_RESULTS = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, text,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(text, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), placed AS (
    SELECT node, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT node, place,
        word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM placed WINDOW onward AS (PARTITION BY node ORDER BY place)
), repeated AS (
    SELECT node, unnest(range(place, place + 3)) AS place FROM phrases
    QUALIFY count(phrase) OVER (PARTITION BY node, phrase) > 1
), measured AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        len(list_filter(words, lambda word: regexp_matches(word, '\pL'))) AS n_letter_words,
        (SELECT count(DISTINCT place) FROM repeated WHERE repeated.node = split.node)
            AS n_repeat_words
    FROM split
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 2 * n_dup_lines <= n_lines AND 10 * n_symbols <= n_words
        AND 10 * n_letter_words >= 7 * n_words
        AND word_chars BETWEEN 3 * n_words AND 10 * n_words AS kept
FROM measured
"""

URL_FILTER_RESULTS = """
WITH rules(rule_host, rule_path, ruling) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
    SELECT row_number() OVER () AS node, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(ruling, 'allow') AS verdict
FROM parts LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY node ORDER BY length(rule) DESC) = 1
"""

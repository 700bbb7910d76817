"""Brute-force DuckDB reference SQL for the queries that have an exact result. Ids must be unique."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM texts WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, min(reached) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reach.doc_id) AS n_links
FROM reach GROUP BY doc_id
"""

_INDEX_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_INDEX_WORDS} AS words FROM documents),
items AS (SELECT coalesce(item_id::VARCHAR, '') AS item_id, {_INDEX_WORDS} AS words FROM benchmark),
phrases AS (
    SELECT item_id, least(len(words), 10) AS width, unnest(list_transform(
        range(1, greatest(len(words) - 9, 1) + 1), lambda i: array_to_string(words[i:i + 9], ' '))) AS phrase
    FROM items WHERE len(words) > 0
),
stretches AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM texts, (SELECT DISTINCT width FROM phrases)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM stretches JOIN phrases USING (width, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

DEDUPLICATED_LINES = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
filled AS (SELECT doc_id, place, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines WHERE content <> ''),
triples AS (
    SELECT doc_id, place, lead(place, 2) OVER following AS last_place,
        [content, lead(content) OVER following, lead(content, 2) OVER following] AS contents
    FROM filled WINDOW following AS (PARTITION BY doc_id ORDER BY place)
),
later AS (
    SELECT * FROM triples WHERE last_place IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, place) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, last_place + 1)) AS place, true AS removed FROM later)
SELECT doc_id,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '') END AS text,
    count(line) AS n_lines, count(removed) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN covered USING (doc_id, place) GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""

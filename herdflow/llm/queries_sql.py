"""Brute-force DuckDB implementations of the corpus reports that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT DISTINCT CAST(item_id AS VARCHAR) AS item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS width
    FROM benchmark
), item_windows AS (
    SELECT item_id, hash(words) AS wording, width, unnest(places) AS item_place,
        unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN places]) AS phrase
    FROM (SELECT *, range(len(words) - width + 1) AS places FROM items WHERE width > 0)
), doc_words AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs
), doc_windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead,
        unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width
    FROM doc_words
), occurrences AS (
    SELECT doc_id, place, item_id, wording, i.width, place - item_place AS diagonal
    FROM doc_windows d JOIN item_windows i
        ON d.width = i.width AND array_to_string(ahead[1:d.width], ' ') = phrase
), runs AS (
    SELECT doc_id, count(*) + width - 1 AS length
    FROM (
        SELECT *, place - row_number() OVER (
            PARTITION BY doc_id, item_id, wording, diagonal ORDER BY place) AS run
        FROM occurrences)
    GROUP BY doc_id, item_id, wording, diagonal, run, width
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT *, unnest(range(place, place + width)) AS word FROM occurrences)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated,
    coalesce((SELECT max(length) FROM runs WHERE runs.doc_id = docs.doc_id), 0) AS longest_match
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS next_word
        FROM docs)
    WHERE next_word IS NOT NULL OR n_words = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM docs
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

"""Equivalent DuckDB queries for the corpus jobs that can be fully expressed in SQL."""

KEPT_WORDS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS spelled
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, spelled IS NOT NULL AND min(doc_id) OVER (PARTITION BY spelled) < doc_id AS is_later FROM windows
), kept AS (
    SELECT * FROM judged QUALIFY NOT bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING)
), totals AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN totals USING (doc_id)
"""

BENCHMARK_HITS = r"""
WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark
), split AS (
    SELECT row_number() OVER () AS row, id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT row, id, is_item, least(len(words), 10) AS width, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM placed
), item_windows AS (
    SELECT id AS item_id, width, ahead FROM runs WHERE is_item AND len(ahead) = width
), document_windows AS (
    SELECT id, place, ahead[1:widths.width] AS ahead
    FROM runs, (SELECT DISTINCT width FROM item_windows) AS widths WHERE NOT is_item
), hits AS (
    SELECT id, item_id, unnest(range(place, place + width)) AS place
    FROM document_windows JOIN item_windows USING (ahead)
), totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (id) WHERE NOT is_item
"""

SIMILAR_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.doc_id, other FROM shared JOIN sizes AS a USING (doc_id) JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT reachable.doc_id, other FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""

BEST_MATCHES = r"""
WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL SELECT item_id, true, max(text) FROM benchmark WHERE item_id IS NOT NULL GROUP BY item_id
), counts AS MATERIALIZED (
    SELECT id, is_item, term, count(*) AS tf FROM texts, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS terms (term)
    GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT id) AS n_documents, sum(tf) AS n_terms FROM counts WHERE NOT is_item
), postings AS (
    SELECT id AS doc_id, term, tf, 25 + 75 * sum(tf) OVER (PARTITION BY id) * n_documents // n_terms AS norm,
           floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight
    FROM counts, corpus WHERE NOT is_item
), scores AS (
    SELECT asked.id AS item_id, doc_id,
           sum(asked.tf * weight * (1000000000 * postings.tf // (1000 * postings.tf + 8 * norm)))::BIGINT AS score
    FROM counts AS asked JOIN postings USING (term) WHERE is_item GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

STRONGEST_PHRASES = r"""
WITH pieces AS MATERIALIZED (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')),
        '[^\x20\x09]+') AS words
    FROM documents
), counts AS MATERIALIZED (
    SELECT lang, words[place:place + width - 1] AS words, count(*) AS a
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM pieces, range(1, 5) AS widths (width))
    GROUP BY 1, 2 HAVING a >= 30
), parts AS MATERIALIZED (
    SELECT whole.*, low, high, part.words AS part, part.a AS part_count
    FROM counts AS whole, range(1, 5) AS lows (low), range(1, 5) AS highs (high), counts AS part
    WHERE low <= high AND high <= len(whole.words) AND high - low + 1 < len(whole.words)
      AND part.lang = whole.lang AND part.words = whole.words[low:high]
), cuts AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, a, head.part_count AS l, rest.part_count AS r,
           (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM parts AS head JOIN parts AS rest USING (lang, words, a)
    WHERE head.low = 1 AND rest.low = head.high + 1 AND rest.high = len(words)
    QUALIFY row_number() OVER (PARTITION BY lang, words ORDER BY score, head.high) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM cuts JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
ANTI JOIN (SELECT lang, part AS words FROM parts WHERE 100 * a >= 80 * part_count) USING (lang, words)
QUALIFY rank <= 2000
"""

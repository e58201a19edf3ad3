"""Brute-force DuckDB reference SQL for the corpus queries that have a single correct result. Assumes unique IDs."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TERMS = (
    rf"regexp_extract_all(coalesce({_LOWERED}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

_CONNECTED_COMPONENTS = """
reach(id, other) AS (FROM links UNION SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.id),
firsts AS (SELECT id, min(other) AS first_id FROM reach GROUP BY id)
"""

EMBEDDING_NEAR_DUPLICATES = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9
),
{_CONNECTED_COMPONENTS}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.id = vec_id) AS n_links,
    coalesce(first_id, vec_id) AS component_id, component_id = vec_id AS kept
FROM embeddings LEFT JOIN firsts ON firsts.id = vec_id
"""

TEXT_NEAR_DUPLICATES = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(_LOWERED)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[n : n + 3] FOR n IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
{_CONNECTED_COMPONENTS}
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
    coalesce(first_id, doc_id) AS component_id, component_id = doc_id AS kept
FROM documents LEFT JOIN firsts ON firsts.id = doc_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH split AS (SELECT doc_id, {_TERMS} AS words FROM documents),
items AS (SELECT item_id, {_TERMS} AS words, least(len(words), 13) AS width FROM benchmark WHERE width > 0),
windows AS (
    SELECT item_id, unnest([words[n : n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS run FROM items
),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([words[n : n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS run
    FROM split, (SELECT DISTINCT width FROM items)
),
covered AS (SELECT doc_id, item_id, unnest(range(place, place + len(run))) AS word FROM runs JOIN windows USING (run)),
found AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM covered GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN found USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS place,
        unnest([md5(array_to_string(words[n : n + 49], ' ')) FOR n IN range(1, len(words) - 48)]) AS run
    FROM split
),
later AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM later),
placed AS (SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word FROM split),
rests AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN rests USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, url, coalesce(html, '') AS payload FROM pages),
ranked AS (
    SELECT *, if(strlen(payload) >= 100, min(page_id) OVER (PARTITION BY payload), page_id) AS first_id FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    if(first_id = page_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to, url
FROM ranked
"""

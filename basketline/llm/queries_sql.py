"""Brute-force reference implementations of selected corpus reports in DuckDB SQL."""

REPEATED_SPANS = """
WITH texts AS MATERIALIZED (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes
    FROM documents),
repeated AS MATERIALIZED (
    SELECT doc_id, start
    FROM (SELECT doc_id, unnest(range(n_bytes - 199)) AS start,
                 unnest([md5_number(bytes[i + 1:i + 200]) FOR i IN range(n_bytes - 199)]) AS string
          FROM texts)
    QUALIFY count(*) OVER (PARTITION BY string) > 1),
spans AS (
    SELECT doc_id, list(start ORDER BY start) FILTER (opens) AS starts,
           list(start + 200 ORDER BY start) FILTER (closes) AS ends
    FROM (SELECT *, coalesce(start - lag(start) OVER w > 200, true) AS opens,
                 coalesce(lead(start) OVER w - start > 200, true) AS closes
          FROM repeated WINDOW w AS (PARTITION BY doc_id ORDER BY start))
    GROUP BY doc_id),
edited AS (
    SELECT doc_id, n_bytes, coalesce(len(starts), 0) AS n_spans,
           unhex(array_to_string(
               [hex(bytes[gap[1] + 1:gap[2]])
                FOR gap IN list_zip(list_concat([0], ends), list_concat(starts, [n_bytes]))],
               '')) AS kept
    FROM texts LEFT JOIN spans USING (doc_id))
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans,
       sha256(kept) AS kept_sha256
FROM edited
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, {_WORDS} AS words FROM documents),
windows AS MATERIALIZED (
    SELECT item_id, size, unnest(range(len(words) - size + 1)) AS item_start,
           unnest([words[i + 1:i + size] FOR i IN range(len(words) - size + 1)]) AS passage
    FROM (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark)
    WHERE size > 0),
passages AS (
    SELECT doc_id, unnest(range(len(words) - size + 1)) AS start,
           unnest([words[i + 1:i + size] FOR i IN range(len(words) - size + 1)]) AS passage
    FROM texts, (SELECT DISTINCT size FROM windows)),
matches AS MATERIALIZED (FROM passages JOIN windows USING (passage)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM matches)
    GROUP BY doc_id),
longest AS (
    SELECT DISTINCT ON (doc_id) doc_id, count(*) + size - 1 AS length, min(start) AS match_start
    FROM (SELECT *, start - item_start AS diagonal, start - row_number() OVER w AS run FROM matches
          WINDOW w AS (PARTITION BY doc_id, item_id, start - item_start ORDER BY start))
    GROUP BY doc_id, item_id, size, diagonal, run ORDER BY length DESC, match_start)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, items IS NOT NULL AS contaminated,
       coalesce(length, 0) AS longest_match, match_start
FROM texts LEFT JOIN hits USING (doc_id) LEFT JOIN longest USING (doc_id)
"""

NEAREST_VECTORS = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM (SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.weights, v.weights)::BIGINT AS score
      FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0)
QUALIFY rank <= 5
"""

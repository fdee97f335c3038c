"""Reference implementations of selected jobs in plain DuckDB SQL, not designed to scale.

The jobs do not run these queries; the tests use them to verify job output.
"""

DOCUMENTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
),
sites AS (SELECT source, count(*) AS pages FROM documents GROUP BY source),
boilerplate AS (
    SELECT lines.source, content
    FROM lines JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
    WHERE content != ''
    GROUP BY lines.source, content, pages
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / pages > 0.01
),
cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (b.content IS NULL), '') AS text,
        count(b.content) AS removed
    FROM lines
    LEFT JOIN boilerplate AS b
        ON lines.source IS NOT DISTINCT FROM b.source AND lines.content = b.content
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(removed, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors AS q JOIN vectors AS c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 5
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^ \t-\r]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', five[1], five[2], five[3], five[4], five[5]) AS shingle
    FROM (
        SELECT
            doc_id,
            unnest(
                list_zip(words, words[2:], words[3:], words[4:], words[5:])
                [:greatest(len(words) - 4, 1)]
            ) AS five
        FROM worded
    )
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
meetings AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other
    FROM meetings JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT
    doc_id,
    coalesce(size, 0) AS n_shingles,
    min(other) AS component_id,
    doc_id = component_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, size
"""

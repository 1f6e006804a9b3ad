WITH RECURSIVE split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents
), document_lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content, len(regexp_extract_all(line, '\S+')) AS n_words
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split)
), shingle_sets AS (
    SELECT doc_id,
           list_distinct([array_to_string(words[n:n + 2], ' ') FOR n IN range(1, greatest(len(words) - 1, 2))]) AS items
    FROM (SELECT doc_id, regexp_extract_all(text, '\S+') AS words FROM documents) WHERE len(words) > 0
), shingles AS (
    SELECT doc_id, len(items) AS n_shingles, unnest(items) AS shingle FROM shingle_sets
), copies AS MATERIALIZED (
    -- The exact Jaccard similarity. MinHash estimates it, so pairs near a half may fall either way.
    SELECT a.doc_id, b.doc_id AS copy_id FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 2 * count(*) >= a.n_shingles + b.n_shingles - count(*)
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT copy_id, origin FROM reached JOIN copies USING (doc_id)
), pages AS (
    SELECT doc_id, min(origin) AS page FROM reached GROUP BY doc_id
), votes AS (
    SELECT content, arg_min(source, doc_id) AS source, min(doc_id) AS first_id
    FROM document_lines JOIN pages USING (doc_id) WHERE content != '' GROUP BY content, page
), boilerplate AS (
    SELECT content, min(first_id) AS first_id FROM votes
    GROUP BY content HAVING count(DISTINCT source) >= 10
), judged AS (
    SELECT doc_id, line, line_no,
           first_id IS NOT NULL AND (
               first_id != doc_id
               OR 2 * sum(n_words) FILTER (first_id IS NOT NULL) OVER whole <= sum(n_words) OVER whole
           ) AS is_removed
    FROM document_lines LEFT JOIN boilerplate USING (content) WINDOW whole AS (PARTITION BY doc_id)
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_removed), '') AS text,
           count(*) FILTER (is_removed) AS n_removed_lines
    FROM judged GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)

-- Compares every two documents that share a shingle, which is exact but suits only small tables.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                             lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM (
        SELECT doc_id, len(words) AS size, generate_subscripts(words, 1) AS place,
               unnest(words) AS word
        FROM worded
    )
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(size - 4, 1)
), sets AS (
    SELECT doc_id, count(DISTINCT shingle) AS size
    FROM documents LEFT JOIN windows USING (doc_id)
    GROUP BY doc_id
), entries AS (
    SELECT DISTINCT doc_id, size, shingle FROM windows JOIN sets USING (doc_id)
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM entries AS one JOIN entries AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT links.doc_id, target FROM links JOIN reached ON reached.doc_id = partner
)
SELECT doc_id, size AS n_shingles, min(target) AS component_id,
       doc_id = min(target) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id, size

WITH split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE doc_id IS NULL AND words <> []
), numbered AS (
    SELECT doc_id, item_id, width, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM split JOIN widths ON doc_id IS NOT NULL OR width = least(len(words), 10)
), passages AS (
    SELECT doc_id, item_id, width, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, item_id, width ORDER BY place
        ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS passage
    FROM numbered QUALIFY place + width - 1 <= n_words
), hits AS (
    SELECT doc.doc_id, item.item_id::VARCHAR AS item,
        unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM passages doc JOIN passages item USING (passage)
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words

WITH
item_words AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM benchmark),
document_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents),
item_passages AS (
    SELECT item_id, least(len(w), 10) AS size,
        unnest([w[i:i + 9] FOR i IN range(1, greatest(len(w) - 8, 2))]) AS passage
    FROM item_words WHERE len(w) > 0),
following_words AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(range(len(w))) AS place, unnest(w) AS word FROM document_words)),
document_passages AS (
    SELECT doc_id, place, ahead[:size] AS passage
    FROM following_words, (SELECT DISTINCT size FROM item_passages)),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
    FROM document_passages JOIN item_passages USING (passage))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM document_words) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words

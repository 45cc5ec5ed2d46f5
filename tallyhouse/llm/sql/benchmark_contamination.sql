WITH termed AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS terms
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT DISTINCT id AS item_id, least(len(terms), 13) AS width,
        array_to_string(terms[place:place + 12], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(terms) - 12, 1) + 1)) AS place
          FROM termed WHERE is_item AND len(terms) > 0)
), document_windows AS (
    SELECT id AS doc_id, width, unnest(range(1, len(terms) - width + 2)) AS place,
        unnest([array_to_string(terms[p:p + width - 1], ' ') FOR p IN range(1, len(terms) - width + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width FROM termed WHERE NOT is_item)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
        FROM document_windows JOIN item_windows USING (width, phrase)
    )
    GROUP BY doc_id
)
SELECT id AS doc_id, len(terms) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(terms), false) AS contaminated
FROM termed LEFT JOIN hits ON id = doc_id
WHERE NOT is_item

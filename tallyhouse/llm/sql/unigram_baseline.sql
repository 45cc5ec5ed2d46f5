WITH tokens AS (
    SELECT doc_id, teaches, unnest(list_append(words, ' end')) AS token FROM document_words JOIN training USING (doc_id)
), counts AS (
    SELECT token, count(*) AS learnt FROM tokens WHERE teaches GROUP BY token
), totals AS (
    SELECT coalesce(sum(learnt), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(learnt) AS n_known, (SELECT train_tokens FROM totals) AS train_tokens,
    sum(log10((coalesce(learnt, 0) + 0.1) / (SELECT train_tokens + 0.1 * (kinds + 1) FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id

-- The columns of language_model_scores that follow from the training counts alone.
WITH tokens AS (
    -- A space is no word, so it can stand for the end token.
    SELECT doc_id, held_out, unnest(list_append(words, ' ')) AS token
    FROM {{ llm.document_words }} JOIN folds USING (doc_id)
), counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY ALL),
totals AS (SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (distinct_tokens + 1))))
           AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens

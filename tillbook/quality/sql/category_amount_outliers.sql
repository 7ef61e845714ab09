WITH debits AS (FROM bank_transactions WHERE transaction_type = 'Debit' AND amount IS NOT NULL),
quartiles AS (
    SELECT category AS label,
           list(amount ORDER BY amount)[ceil(count(*) / 4)::BIGINT] AS low,
           list(amount ORDER BY amount)[ceil(3 * count(*) / 4)::BIGINT] AS high
    FROM debits GROUP BY category
)
SELECT transaction_id, category, amount, is_outlier,
       (high + 3 * (high - low))::DECIMAL(22, 2) AS upper_fence
FROM debits JOIN quartiles ON category IS NOT DISTINCT FROM label
WHERE amount > upper_fence

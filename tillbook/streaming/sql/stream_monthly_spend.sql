WITH latest AS (
    FROM incoming_transactions WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY received_at DESC, arrival_id DESC) = 1
)
SELECT strftime(transaction_date, '%Y-%m') AS month, category, count(*) AS transaction_count,
       sum(amount)::DECIMAL(22, 2) AS total_spend
FROM latest WHERE transaction_type = 'Debit' AND coalesce(is_outlier, 0) = 0
GROUP BY ALL

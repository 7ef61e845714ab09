WITH staged AS (
    SELECT transaction_id, sum(copies)::BIGINT AS staging_rows,
           min(amount) AS least_amount, max(amount) AS greatest_amount
    FROM {{ cleaning.typed_rows }}
    WHERE transaction_id IS NOT NULL
    GROUP BY ALL
)
SELECT staged.*, amount AS posted_amount,
       CASE WHEN posted.transaction_id IS NULL THEN 'new'
            WHEN amount IS NULL OR least_amount IS NULL THEN 'no_amount'
            WHEN amount = least_amount AND amount = greatest_amount THEN 'same_amount'
            ELSE 'amount_differs' END AS outcome
FROM staged LEFT JOIN bank_transactions AS posted USING (transaction_id)

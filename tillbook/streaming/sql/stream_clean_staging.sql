WITH medians AS (
    SELECT category, grouping(category) = 1 AS overall,
           list(amount ORDER BY amount)[count(*) // 2 + 1] AS middle
    FROM bank_transactions WHERE amount IS NOT NULL GROUP BY ROLLUP (category)
), filled AS (
    SELECT transaction_id, customer_id, transaction_date, category,
           coalesce(amount, middle, (SELECT middle FROM medians WHERE overall)) AS amount, status
    FROM {{ cleaning.typed_rows }} LEFT JOIN medians USING (category)
    WHERE transaction_date IS NOT NULL
)
SELECT *, if(amount > 1000000, 1, 0) AS is_outlier FROM filled

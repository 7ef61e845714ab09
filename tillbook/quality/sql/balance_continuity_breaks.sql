WITH followed AS (
    SELECT *, balance_after_transaction AS recorded_balance,
           lag(balance_after_transaction) OVER (
               PARTITION BY customer_id
               ORDER BY transaction_date, transaction_time NULLS FIRST, transaction_id
           ) AS previous_balance
    FROM {{ reports.facts }} WHERE is_outlier = 0
)
SELECT transaction_id, customer_id, previous_balance, recorded_balance,
       (previous_balance + if(status = 'Success', signed_amount, 0))::DECIMAL(22, 2)
           AS expected_balance,
       (recorded_balance - expected_balance)::DECIMAL(22, 2) AS difference
FROM followed
WHERE difference <> 0
  AND (status = 'Success' AND transaction_type = 'Transfer'
       AND recorded_balance = previous_balance + amount) IS NOT TRUE

SELECT transaction_id, customer_id, transaction_date, transaction_type, amount,
       (sum(signed_amount) OVER history)::DECIMAL(22, 2) AS running_balance
FROM {{ reports.facts }} WHERE status = 'Success' AND is_outlier = 0
WINDOW history AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_time NULLS FIRST)

WITH RECURSIVE steps AS MATERIALIZED (
    SELECT transaction_id, customer_id, status, coalesce(signed_amount, 0) AS change,
           row_number() OVER (
               PARTITION BY customer_id
               ORDER BY transaction_date, transaction_time NULLS FIRST, transaction_id) AS step
    FROM {{ reports.facts }} WHERE is_outlier = 0
), ledger AS (
    SELECT customer_id, 0::BIGINT AS step, NULL::VARCHAR AS transaction_id, NULL::VARCHAR AS status,
           CASE account_type WHEN 'Savings' THEN 500 WHEN 'Current' THEN -10000 ELSE 0 END AS lowest,
           false AS declined, opening_balance::DECIMAL(22, 2) AS balance
    FROM bank_customers
    UNION ALL
    SELECT steps.customer_id, steps.step, steps.transaction_id, steps.status, lowest,
           (steps.status = 'Success' AND balance + change < lowest) IS TRUE,
           if(steps.status = 'Success' AND balance + change >= lowest, balance + change, balance)
    FROM ledger JOIN steps ON steps.customer_id = ledger.customer_id AND steps.step = ledger.step + 1
)
SELECT transaction_id, customer_id, if(declined, 'Failed', status) AS ledger_status, declined,
       balance AS ledger_balance
FROM ledger WHERE step > 0

SELECT customer_id, customer_name, count(*) AS successful_transactions,
       sum(if(transaction_type IN ('Credit', 'Deposit'), amount, 0))::DECIMAL(22, 2) AS total_inflow,
       sum(if(transaction_type IN ('Debit', 'Withdrawal'), amount, 0))::DECIMAL(22, 2) AS total_outflow,
       sum(signed_amount)::DECIMAL(22, 2) AS net_change
FROM {{ reports.facts }} WHERE status = 'Success' AND is_outlier = 0
GROUP BY ALL
ORDER BY net_change DESC NULLS LAST, customer_id, customer_name LIMIT 15

SELECT customer_id,
       (opening_balance + coalesce(sum(if(transaction_type IN ('Credit', 'Deposit'), amount, -amount))
                                   FILTER (status = 'Success'), 0))::DECIMAL(22, 2) AS balance,
       count(*) FILTER (status = 'Pending') AS pending_count,
       coalesce(sum(amount) FILTER (status = 'Pending'), 0)::DECIMAL(22, 2) AS pending_amount
FROM bank_customers
LEFT JOIN (FROM {{ plans.upsert_transactions }} WHERE is_outlier = 0) USING (customer_id)
GROUP BY customer_id, opening_balance

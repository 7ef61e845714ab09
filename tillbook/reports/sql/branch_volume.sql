SELECT branch_code, bank_branches.city, region, count(*) AS transaction_count,
       sum(amount)::DECIMAL(22, 2) AS total_amount
FROM bank_transactions JOIN bank_customers USING (customer_id) JOIN bank_branches USING (branch_code)
WHERE is_outlier = 0
GROUP BY ALL

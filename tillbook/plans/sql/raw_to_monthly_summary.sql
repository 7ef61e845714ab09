SELECT strftime(transaction_date, '%Y-%m') AS month, region, category, count(*) AS transaction_count,
       sum(amount)::DECIMAL(22, 2) AS total_spend
FROM {{ cleaning.admitted_rows }} JOIN {{ reports.customers_with_region }} USING (customer_id)
WHERE transaction_type = 'Debit' AND is_outlier = 0 AND branch_code IS NOT NULL
GROUP BY ALL

SELECT month, region, category, count(*) AS transaction_count,
       sum(amount)::DECIMAL(22, 2) AS total_spend
FROM {{ reports.spend }} JOIN {{ reports.customers_with_region }} USING (customer_id)
WHERE branch_code IS NOT NULL
GROUP BY ALL

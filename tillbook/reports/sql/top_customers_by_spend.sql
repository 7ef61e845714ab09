SELECT customer_id, customer_name, age, gender, city, region, total_spend
FROM {{ reports.spend_per_customer }} JOIN {{ reports.customers_with_region }} USING (customer_id)
WHERE branch_code IS NOT NULL
ORDER BY total_spend DESC NULLS LAST, customer_id LIMIT 10

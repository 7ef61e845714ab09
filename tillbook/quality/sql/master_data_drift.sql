SELECT customer_id, field_name, recorded_value, master_value, count(*) AS row_count,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM (FROM bank_transactions UNPIVOT (recorded_value FOR field_name IN (customer_name, account_type)))
JOIN (FROM bank_customers UNPIVOT (master_value FOR field_name IN (customer_name, account_type)))
     USING (customer_id, field_name)
WHERE recorded_value <> master_value
GROUP BY ALL

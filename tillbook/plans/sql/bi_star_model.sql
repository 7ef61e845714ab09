SELECT transaction_id, transaction_date, month, transaction_type, category, amount, payment_mode,
       status, is_outlier, facts.city AS transaction_city, customer_id, master.customer_name, age,
       gender, master.account_type, master.city AS customer_city, branch_code, branch_name,
       bank_branches.city AS branch_city, region
FROM {{ reports.facts }} AS facts
LEFT JOIN bank_customers AS master USING (customer_id)
LEFT JOIN bank_branches USING (branch_code)

-- The size and total of each object in the reporting database, over the tables as they stand.
SELECT 'branches' AS object_name, count(*) AS row_count, NULL AS amount FROM bank_branches
UNION ALL SELECT 'customers', count(*), sum(opening_balance) FROM bank_customers
UNION ALL SELECT 'transactions', count(*), sum(amount) FROM bank_transactions
UNION ALL SELECT 'v_monthly_summary', count(*), sum(total_spend) FROM {{ reports.monthly_region_summary }}
UNION ALL SELECT 'v_customer_spend', count(*), sum(total_spend) FROM {{ reports.customer_spend_summary }}

SELECT * FROM {{ reports.customer_spend_summary }}
ORDER BY total_spend DESC NULLS LAST, customer_id LIMIT 10

SELECT month, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       sum(amount)::DECIMAL(22, 2) AS total_amount
FROM {{ reports.facts }} GROUP BY month

SELECT customer_id, customer_name, sum(amount)::DECIMAL(22, 2) AS total_spend,
       (dense_rank() OVER (ORDER BY total_spend DESC NULLS LAST))::INT AS spend_rank
FROM {{ reports.spend }}
GROUP BY customer_id, customer_name
ORDER BY spend_rank, customer_id, customer_name LIMIT 10

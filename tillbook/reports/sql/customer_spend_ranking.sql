SELECT customer_id, total_spend, dense_rank() OVER ladder AS spend_rank,
       (sum(total_spend) OVER ladder)::DECIMAL(22, 2) AS cumulative_spend,
       cumulative_spend::DOUBLE / nullif(sum(total_spend) OVER (), 0)::DOUBLE AS cumulative_share
FROM {{ reports.spend_per_customer }} WHERE total_spend IS NOT NULL
WINDOW ladder AS (ORDER BY total_spend DESC)

SELECT branch_code,
       (row_number() OVER (PARTITION BY branch_code ORDER BY total_spend DESC, customer_id))::INT
           AS spend_position,
       customer_id, customer_name, total_spend,
       total_spend::DOUBLE / nullif(sum(total_spend) OVER (PARTITION BY branch_code), 0)::DOUBLE
           AS branch_share
FROM {{ reports.spend_per_customer }} JOIN bank_customers USING (customer_id)
WHERE total_spend IS NOT NULL AND branch_code IS NOT NULL
QUALIFY spend_position <= 3

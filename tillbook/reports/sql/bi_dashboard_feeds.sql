WITH panels AS (
    SELECT CASE 0 WHEN grouping(category) THEN 'category' WHEN grouping(month) THEN 'month'
                  WHEN grouping(city) THEN 'city' WHEN grouping(customer_id) THEN 'customer'
                  ELSE 'cards' END AS panel,
           if(panel = 'cards', 'all', coalesce(category, month, city, customer_id)) AS label,
           sum(amount)::DECIMAL(22, 2) AS total_spend, count(*) AS total_transactions,
           total_spend::DOUBLE / count(*) AS avg_transaction_value, avg(failed) AS failed_rate
    FROM {{ reports.spend }} GROUP BY GROUPING SETS (category, month, city, customer_id, ())
)
SELECT *, total_spend::DOUBLE
              / (SELECT nullif(total_spend, 0)::DOUBLE FROM panels WHERE panel = 'cards') AS spend_share
FROM panels
QUALIFY panel <> 'customer'
     OR row_number() OVER (PARTITION BY panel ORDER BY total_spend DESC NULLS LAST, label) <= 10

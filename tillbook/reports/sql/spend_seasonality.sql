WITH months AS (
    SELECT month, month(transaction_date)::INT AS month_of_year, sum(amount) AS spend
    FROM {{ reports.spend }} WHERE amount IS NOT NULL GROUP BY ALL
)
SELECT month_of_year, count(*)::INT AS years_seen, avg(spend)::DOUBLE AS avg_spend,
       avg_spend / nullif(avg(avg_spend) OVER (), 0) AS seasonal_index,
       (rank() OVER (ORDER BY avg_spend DESC))::INT AS peak_rank
FROM months GROUP BY month_of_year

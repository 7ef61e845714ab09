WITH active AS (
    SELECT customer_id, date_trunc('month', transaction_date) AS start, coalesce(sum(amount), 0) AS spend,
           start = min(start) OVER (PARTITION BY customer_id) AS is_first
    FROM {{ reports.spend }} GROUP BY customer_id, start
), carried AS (SELECT customer_id, start + INTERVAL 1 MONTH AS start, spend AS previous FROM active)
SELECT strftime(start, '%Y-%m') AS month,
       CASE WHEN spend IS NULL THEN 'lapsed' WHEN is_first THEN 'new'
            WHEN previous IS NULL THEN 'returning' ELSE 'continuing' END AS movement,
       count(*) AS customer_count, coalesce(sum(spend), 0)::DECIMAL(22, 2) AS total_spend,
       coalesce(sum(previous), 0)::DECIMAL(22, 2) AS prev_month_spend,
       (total_spend - prev_month_spend)::DECIMAL(22, 2) AS spend_change
FROM active FULL JOIN carried USING (customer_id, start)
WHERE start > (SELECT min(start) FROM active) AND start <= (SELECT max(start) FROM active)
GROUP BY month, movement

WITH marked AS (
    SELECT *, coalesce(date_diff('month', lag(transaction_date) OVER series, transaction_date), 2) > 1
                  AS starts_run
    FROM {{ reports.facts }} WHERE is_outlier = 0 AND amount > 0
    WINDOW series AS (PARTITION BY customer_id, transaction_type, amount ORDER BY transaction_date)
), runs AS (
    SELECT *, count(*) FILTER (starts_run) OVER series AS run
    FROM marked
    WINDOW series AS (PARTITION BY customer_id, transaction_type, amount ORDER BY transaction_date)
), counted AS (
    SELECT *, count(category) OVER (PARTITION BY customer_id, transaction_type, amount, run, category)
                  AS uses
    FROM runs
)
SELECT customer_id, transaction_type, amount, min(month) AS first_month, max(month) AS last_month,
       count(DISTINCT month)::INT AS month_count, count(*) AS transaction_count,
       first(category ORDER BY uses DESC, category) AS category,
       last_month = (SELECT max(month) FROM {{ reports.facts }}) AS still_running
FROM counted
GROUP BY customer_id, transaction_type, amount, run
HAVING month_count >= 3

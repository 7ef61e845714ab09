WITH moves AS (FROM {{ reports.facts }} WHERE status = 'Success' AND is_outlier = 0),
months AS (
    SELECT customer_id,
           strftime(unnest(generate_series(date_trunc('month', min(transaction_date)),
                                           max(transaction_date), INTERVAL 1 MONTH)), '%Y-%m') AS month
    FROM moves GROUP BY customer_id
), sums AS (
    SELECT customer_id, month, count(transaction_id) AS transaction_count,
           coalesce(sum(if(transaction_type IN ('Credit', 'Deposit'), amount, 0)), 0) AS came,
           coalesce(sum(if(transaction_type IN ('Credit', 'Deposit'), 0, amount)), 0) AS went
    FROM months LEFT JOIN moves USING (customer_id, month) GROUP BY ALL
)
SELECT customer_id, month, transaction_count,
       (opening_balance + coalesce(sum(came - went) OVER earlier, 0))::DECIMAL(22, 2) AS month_opening,
       came::DECIMAL(22, 2) AS money_in, went::DECIMAL(22, 2) AS money_out,
       (month_opening + came - went)::DECIMAL(22, 2) AS month_closing
FROM sums JOIN bank_customers USING (customer_id)
WINDOW earlier AS (
    PARTITION BY customer_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)

WITH cells AS (
    SELECT bank_customers.account_type, gender, (floor(age / 10) * 10)::INT AS age_decade, category,
           count(DISTINCT customer_id) AS spender_count, count(*) AS transaction_count,
           sum(amount)::DECIMAL(22, 2) AS total_spend
    FROM {{ reports.spend }} JOIN bank_customers USING (customer_id)
    GROUP BY ALL
)
SELECT *, total_spend::DOUBLE / nullif(sum(total_spend) OVER kind, 0)::DOUBLE AS category_share
FROM cells WINDOW kind AS (PARTITION BY account_type, gender, age_decade)

WITH spenders AS (
    SELECT customer_id, sum(amount) AS spend, (100 * sum(amount))::HUGEINT AS cents,
           nullif(count(amount), 0) AS amounts, count(*) AS transactions
    FROM {{ reports.spend }} GROUP BY ALL
)
SELECT customer_id, customer_name, age, gender, city, account_type,
       spend::DECIMAL(22, 2) AS total_spend,
       (sign(cents) * ((2 * abs(cents) + amounts) // (2 * amounts)) * 0.01)::DECIMAL(12, 2)
           AS avg_transaction,
       coalesce(transactions, 0) AS num_transactions
FROM bank_customers LEFT JOIN spenders USING (customer_id)

SELECT month, category, count(*) AS transaction_count, sum(amount)::DECIMAL(22, 2) AS total_spend
FROM {{ reports.spend }}
GROUP BY ALL

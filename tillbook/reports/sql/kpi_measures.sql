SELECT grouping(transaction_type) = 1 AS is_total, transaction_type,
       sum(amount)::DECIMAL(22, 2) AS total_spend, count(*) AS total_transactions,
       total_spend::DOUBLE / count(*) AS avg_transaction_value, avg(failed) AS failed_rate
FROM {{ reports.facts }} GROUP BY ROLLUP (transaction_type)

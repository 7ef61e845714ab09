SELECT grouping(month) = 1 AS all_months, grouping(city) = 1 AS all_cities, month, city,
       sum(amount)::DECIMAL(22, 2) AS total_spend, count(*) AS total_transactions,
       total_spend::DOUBLE / count(*) AS avg_transaction_value, avg(failed) AS failed_rate
FROM {{ reports.spend }} GROUP BY CUBE (month, city) HAVING count(*) > 0

SELECT grouping(category) = 1 AS is_total, category, count(*) AS transaction_count,
       count(*) FILTER (is_outlier <> 0) AS outlier_count,
       sum(amount)::DECIMAL(22, 2) AS total_with,
       (sum(amount) FILTER (is_outlier = 0))::DECIMAL(22, 2) AS total_without,
       avg(amount)::DOUBLE AS mean_with,
       (avg(amount) FILTER (is_outlier = 0))::DOUBLE AS mean_without,
       total_with::DOUBLE / nullif(total_without, 0)::DOUBLE AS inflation
FROM bank_transactions WHERE transaction_type = 'Debit'
GROUP BY ROLLUP (category)

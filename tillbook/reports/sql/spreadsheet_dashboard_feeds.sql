SELECT CASE 0 WHEN grouping(category) THEN 'category' WHEN grouping(month) THEN 'month'
              WHEN grouping(city) THEN 'city' WHEN grouping(status) THEN 'status'
              ELSE 'cards' END AS panel,
       if(panel = 'cards', 'all', coalesce(category, month, city, status)) AS label,
       count(*) AS transaction_count, sum(amount)::DECIMAL(22, 2) AS total_amount,
       avg(failed) AS failed_rate
FROM {{ reports.facts }} GROUP BY GROUPING SETS (category, month, city, status, ())

SELECT category, count(amount) AS amount_count, count(*) - count(amount) AS missing_count,
       list(amount ORDER BY amount NULLS LAST)[(count(amount) + 1) // 2] AS lower_median,
       list(amount ORDER BY amount NULLS LAST)[count(amount) // 2 + 1] AS upper_median
FROM (SELECT category, amount, unnest(range(copies)) FROM {{ cleaning.typed_rows }})
GROUP BY category

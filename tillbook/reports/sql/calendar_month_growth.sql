WITH series AS (
    SELECT grouping(category) = 1 AS is_total, category, month,
           sum(amount)::DECIMAL(22, 2) AS total_spend
    FROM {{ reports.spend }} GROUP BY month, ROLLUP (category)
)
SELECT later.*, earlier.total_spend AS prev_month_spend,
       (coalesce(later.total_spend, 0) - prev_month_spend)::DOUBLE
           / nullif(prev_month_spend, 0)::DOUBLE AS mom_growth
FROM series AS later
LEFT JOIN series AS earlier
       ON earlier.is_total = later.is_total AND earlier.category IS NOT DISTINCT FROM later.category
      AND earlier.month = strftime((later.month || '-01')::DATE - 1, '%Y-%m')

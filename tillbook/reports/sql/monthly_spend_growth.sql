WITH months AS (
    SELECT month, sum(amount)::DECIMAL(22, 2) AS total_spend,
           lag(total_spend) OVER (ORDER BY month) AS prev_month_spend
    FROM {{ reports.spend }} GROUP BY month
), in_cents AS (
    SELECT *, (100 * (total_spend - prev_month_spend))::HUGEINT AS rise,
           nullif(100 * prev_month_spend, 0)::HUGEINT AS base
    FROM months
)
SELECT month, total_spend, prev_month_spend,
       (sign(rise) * sign(base) * ((20000 * abs(rise) + abs(base)) // (2 * abs(base))) * 0.01)
           ::DECIMAL(22, 2) AS mom_growth_pct
FROM in_cents

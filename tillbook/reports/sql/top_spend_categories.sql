WITH ranked AS (
    SELECT (row_number() OVER ranking)::INT AS spend_position, category,
           sum(amount)::DECIMAL(22, 2) AS total_spend,
           (100 * sum(amount))::HUGEINT AS own,
           (100 * sum(sum(amount)) OVER ranking)::HUGEINT AS so_far,
           nullif(100 * sum(sum(amount)) OVER (), 0)::HUGEINT AS whole
    FROM {{ reports.spend }} GROUP BY category
    WINDOW ranking AS (ORDER BY sum(amount) DESC NULLS LAST, category NULLS FIRST)
)
SELECT spend_position, category, total_spend,
       (sign(own) * sign(whole) * ((20000 * abs(own) + abs(whole)) // (2 * abs(whole))) * 0.01)
           ::DECIMAL(22, 2) AS share_pct,
       (sign(so_far) * sign(whole) * ((20000 * abs(so_far) + abs(whole)) // (2 * abs(whole))) * 0.01)
           ::DECIMAL(22, 2) AS cumulative_pct
FROM ranked WHERE spend_position <= 3

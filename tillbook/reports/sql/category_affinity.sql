WITH members AS (
    SELECT DISTINCT customer_id, month, category FROM {{ reports.spend }}
    WHERE category <> 'Uncategorized'
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS baskets FROM members
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS basket_count,
       count(*) / a.baskets AS confidence,
       confidence / (b.baskets / (SELECT count(DISTINCT (customer_id, month)) FROM members)) AS lift
FROM counted AS a JOIN counted AS b USING (customer_id, month)
WHERE a.category <> b.category
GROUP BY a.category, b.category, a.baskets, b.baskets

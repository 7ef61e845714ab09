WITH favourites AS (
    SELECT customer_id, category AS top_category
    FROM {{ reports.spend }} WHERE category IS NOT NULL GROUP BY customer_id, category
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY sum(amount) DESC NULLS LAST, category) = 1
), leaders AS (
    SELECT (row_number() OVER (ORDER BY total_spend DESC NULLS LAST, customer_id))::INT
               AS spend_position,
           customer_id, customer_name, age, gender, city, account_type, region, total_spend,
           top_category
    FROM {{ reports.spend_per_customer }}
    JOIN {{ reports.customers_with_region }} USING (customer_id)
    LEFT JOIN favourites USING (customer_id)
    QUALIFY spend_position <= 5
), alike AS (
    SELECT trait
    FROM leaders UNPIVOT (held FOR trait IN (gender, city, account_type, region, top_category))
    GROUP BY trait, held HAVING count(*) = (SELECT count(*) FROM leaders)
)
SELECT *, (SELECT coalesce(string_agg(trait, ',' ORDER BY list_position(
               ['gender', 'city', 'account_type', 'region', 'top_category'], trait)), '')
           FROM alike) AS shared_traits
FROM leaders

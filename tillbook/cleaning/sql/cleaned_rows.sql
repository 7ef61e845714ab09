-- The typed rows with imputed amounts, repaired card balances and the outlier flag.
WITH typed AS {{ cleaning.typed_rows }},
amounts AS (SELECT category, amount, unnest(range(copies)) FROM typed WHERE amount IS NOT NULL),
medians AS (
    SELECT category, list(amount ORDER BY amount)[count(*) // 2 + 1] AS middle
    FROM amounts GROUP BY ROLLUP (category)
), filled AS (
    SELECT typed.* EXCLUDE (amount), amount AS read_amount, middle AS category_median,
           coalesce(amount, middle, (SELECT middle FROM medians WHERE category IS NULL)) AS amount
    FROM typed LEFT JOIN medians USING (category)
)
SELECT *, if(account_type = 'Credit Card', abs(balance), balance) AS balance_after_transaction,
       if(amount > 1000000, 1, 0) AS is_outlier
FROM filled

SELECT * EXCLUDE (rarity), -rarity AS copies
FROM (
    SELECT -count(*) AS rarity, transaction_id, customer_id, transaction_date, transaction_time,
           amount, payment_mode, status
    FROM {{ cleaning.raw_rows }}
    GROUP BY ALL HAVING count(*) > 1
    ORDER BY ALL NULLS FIRST LIMIT 10
)

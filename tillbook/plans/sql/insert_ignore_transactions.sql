SELECT * FROM bank_transactions
UNION ALL
SELECT * EXCLUDE (arrival_id, received_at, from_first, from_last)
FROM {{ cleaning.admitted_arrivals }} ANTI JOIN bank_transactions USING (transaction_id)
WHERE from_first = 1

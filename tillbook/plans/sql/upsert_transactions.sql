WITH latest AS (
    SELECT * EXCLUDE (arrival_id, received_at, from_first, from_last)
    FROM {{ cleaning.admitted_arrivals }} WHERE from_last = 1
)
SELECT *, 'kept' AS row_source FROM bank_transactions ANTI JOIN latest USING (transaction_id)
UNION ALL SELECT *, 'replaced' FROM latest SEMI JOIN bank_transactions USING (transaction_id)
UNION ALL SELECT *, 'added' FROM latest ANTI JOIN bank_transactions USING (transaction_id)

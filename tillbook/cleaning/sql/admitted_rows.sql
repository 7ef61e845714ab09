-- The least cleaned row of each id among those that meet the fact table's constraints.
SELECT * FROM {{ cleaning.cleaned_rows }}
WHERE transaction_id IS NOT NULL AND customer_name IS NOT NULL AND account_type IS NOT NULL
  AND transaction_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM bank_customers)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY [coalesce(cell, '') FOR cell IN [
        raw.transaction_id, raw.customer_id, raw.customer_name, raw.account_type,
        raw.transaction_date, raw.transaction_time, raw.transaction_type, raw.category, raw.amount,
        raw.balance_after_transaction, raw.city, raw.payment_mode, raw.status]]) = 1

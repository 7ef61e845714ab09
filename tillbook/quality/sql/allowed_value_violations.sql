WITH allowed AS (
    SELECT field_name, canonical AS bad_value FROM spelling_rules
    UNION ALL VALUES ('category', 'Uncategorized'), ('payment_mode', 'Unknown'), ('status', 'Unknown')
    UNION ALL SELECT 'transaction_type', unnest(['Debit', 'Credit', 'Transfer', 'Withdrawal', 'Deposit'])
)
SELECT field_name, bad_value, count(*) AS row_count
FROM (FROM incoming_transactions UNPIVOT (bad_value FOR field_name IN (
    account_type, category, city, payment_mode, status, transaction_type)))
ANTI JOIN allowed USING (field_name, bad_value)
GROUP BY ALL

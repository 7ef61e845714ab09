SELECT transaction_id, customer_id, raw.balance_after_transaction AS raw_balance,
       abs(balance) AS repaired_balance, copies
FROM {{ cleaning.typed_rows }}
WHERE account_type = 'Credit Card' AND balance < 0

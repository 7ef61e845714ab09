SELECT transaction_id, amount FROM raw_transactions_staging WHERE regexp_matches(amount, '[₹,]')

SELECT transaction_id, customer_id, customer_name, account_type, transaction_date, transaction_time,
       transaction_type, category, amount, balance_after_transaction, city, payment_mode, status,
       is_outlier
FROM {{ cleaning.cleaned_rows }} WHERE transaction_date IS NOT NULL

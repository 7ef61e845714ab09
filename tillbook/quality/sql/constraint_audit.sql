SELECT check_name, bad_rows, bad_rows = 0 AS passed
FROM (
    SELECT count(*) - count(transaction_id) AS null_transaction_id,
           count(*) - count(customer_id) AS null_customer_id,
           count(*) - count(customer_name) AS null_customer_name,
           count(*) - count(account_type) AS null_account_type,
           count(*) - count(transaction_date) AS null_transaction_date,
           count(*) - count(is_outlier) AS null_is_outlier,
           count(transaction_id) - count(DISTINCT transaction_id) AS repeated_key,
           count(*) FILTER (transaction_id IN (SELECT transaction_id FROM bank_transactions))
               AS key_already_posted,
           count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM bank_customers))
               AS unknown_customer
    FROM incoming_transactions
) UNPIVOT (bad_rows FOR check_name IN (COLUMNS(*)))

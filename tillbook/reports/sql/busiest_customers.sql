SELECT customer_id, customer_name,
       (SELECT count(*) FROM bank_transactions WHERE customer_id = bank_customers.customer_id)
           AS transaction_count
FROM bank_customers
ORDER BY transaction_count DESC, customer_id LIMIT 10

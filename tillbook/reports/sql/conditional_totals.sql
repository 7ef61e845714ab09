SELECT coalesce(sum(amount) FILTER (transaction_date >= DATE '2024-01-01'), 0)::DECIMAL(22, 2)
           AS amount_since,
       count(*) FILTER (lower(status) = 'failed') AS failed_count
FROM bank_transactions WHERE lower(category) = 'groceries'

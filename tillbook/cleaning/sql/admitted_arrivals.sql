-- The arrivals that meet the fact table's constraints, numbered from each id's first and last.
SELECT * REPLACE (coalesce(is_outlier, 0) AS is_outlier),
       row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, arrival_id) AS from_first,
       row_number() OVER (PARTITION BY transaction_id
                          ORDER BY received_at DESC, arrival_id DESC) AS from_last
FROM incoming_transactions
WHERE transaction_id IS NOT NULL AND customer_name IS NOT NULL AND account_type IS NOT NULL
  AND transaction_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM bank_customers)

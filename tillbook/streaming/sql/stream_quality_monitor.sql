SELECT received_at::DATE AS received_day, count(*) AS arrival_count,
       count(*) FILTER (transaction_id IS NULL OR customer_id IS NULL OR customer_name IS NULL
                        OR account_type IS NULL OR transaction_date IS NULL) AS missing_required,
       count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM bank_customers))
           AS unknown_customer,
       count(*) - count(amount) AS missing_amount,
       count(*) FILTER (received_at::DATE - transaction_date > 1) AS late_count,
       max(received_at::DATE - transaction_date)::INT AS max_days_late
FROM incoming_transactions GROUP BY received_day

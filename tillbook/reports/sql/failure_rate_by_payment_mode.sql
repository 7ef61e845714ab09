SELECT payment_mode, count(*) AS transaction_count,
       count(*) FILTER (status = 'Failed') AS failed_count,
       count(*) FILTER (status = 'Pending') AS pending_count,
       failed_count / transaction_count AS failed_rate,
       pending_count / transaction_count AS pending_rate,
       (rank() OVER (ORDER BY failed_rate DESC))::INT AS failure_rank
FROM bank_transactions GROUP BY payment_mode

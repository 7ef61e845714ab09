SELECT status, count(*) AS transaction_count,
       ((20000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) * 0.01)
           ::DECIMAL(5, 2) AS percentage
FROM bank_transactions GROUP BY status

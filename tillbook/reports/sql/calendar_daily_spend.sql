SELECT calendar.*, count(transaction_id) AS transaction_count,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_spend
FROM {{ reports.calendar }} AS calendar LEFT JOIN {{ reports.spend }} ON transaction_date = calendar_date
GROUP BY ALL

SELECT transaction_id, customer_id, amount,
       lag(transaction_id) OVER alike AS previous_id,
       date_diff('second', lag(moment) OVER alike, moment) AS seconds_apart
FROM {{ reports.facts }}
WHERE transaction_type = 'Debit' AND status = 'Success' AND moment IS NOT NULL AND amount IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, amount, payment_mode ORDER BY moment, transaction_id)
QUALIFY seconds_apart <= 60

-- The fact table with each row's month, moment and effect on the balance.
SELECT *, strftime(transaction_date, '%Y-%m') AS month,
       transaction_date + TRY_CAST(transaction_time AS TIME) AS moment,
       if(transaction_type IN ('Credit', 'Deposit'), amount, -amount) AS signed_amount,
       if(status = 'Failed', 1, 0) AS failed
FROM bank_transactions

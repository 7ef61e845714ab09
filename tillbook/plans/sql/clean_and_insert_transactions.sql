SELECT transaction_id, customer_id, transaction_date,
       nullif(regexp_extract(transaction_time, '^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$'), '')
           AS transaction_time,
       category, amount, is_outlier
FROM {{ cleaning.admitted_rows }} ANTI JOIN bank_transactions USING (transaction_id)

SELECT sum(if(category IS NULL OR regexp_full_match(category, ' *'), 1, 0))::BIGINT AS missing_category,
       sum(if(payment_mode IS NULL OR regexp_full_match(payment_mode, ' *'), 1, 0))::BIGINT
           AS missing_payment_mode,
       sum(if(amount IS NULL OR regexp_full_match(amount, ' *'), 1, 0))::BIGINT AS missing_amount,
       count(*) AS total_rows
FROM raw_transactions_staging

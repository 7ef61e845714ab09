SELECT sum(if(regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d'), 1, 0))::BIGINT AS yyyy_mm_dd,
       sum(if(regexp_full_match(transaction_date, '\d\d/\d\d/\d{4}'), 1, 0))::BIGINT AS dd_mm_yyyy,
       sum(if(regexp_full_match(transaction_date, '\d\d-\d\d-\d{4}'), 1, 0))::BIGINT AS mm_dd_yyyy,
       sum(if(regexp_full_match(transaction_date, '\d\d-[A-Za-z]{3}-\d{4}'), 1, 0))::BIGINT AS dd_mon_yyyy,
       count(*) AS total_rows
FROM raw_transactions_staging

WITH cells AS (
    SELECT *, true AS present, regexp_full_match(cell, '[\s\v\x{85}\p{Z}]*') AS blank
    FROM raw_transactions_staging UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), listed AS (
    SELECT unnest(['transaction_id', 'customer_id', 'customer_name', 'account_type',
                   'transaction_date', 'transaction_time', 'transaction_type', 'category', 'amount',
                   'balance_after_transaction', 'city', 'payment_mode', 'status']) AS column_name
)
SELECT column_name,
       count(present) - count(cell) AS null_count,
       count(*) FILTER (blank) AS blank_count,
       count(*) FILTER (NOT blank AND regexp_matches(cell, '^[\s\v\x{85}\p{Z}]|[\s\v\x{85}\p{Z}]$'))
           AS padded_count,
       count(DISTINCT cell) AS distinct_count,
       max(length(cell))::INT AS max_length
FROM listed LEFT JOIN cells USING (column_name)
GROUP BY column_name

SELECT unnest(raw), copies, reasons
FROM (
    SELECT raw, copies,
           concat_ws(',', if(transaction_id IS NULL, 'missing_id', NULL),
                     if(customer_name IS NULL, 'missing_name', NULL),
                     if(account_type IS NULL, 'missing_account_type', NULL),
                     if(transaction_date IS NULL, 'bad_date', NULL),
                     if(customer_id IN (SELECT customer_id FROM bank_customers),
                        NULL, 'unknown_customer')) AS reasons
    FROM {{ cleaning.typed_rows }}
) WHERE reasons <> ''

SELECT date_text, if(transaction_date IS NULL, NULL, date_shape) AS date_form,
       transaction_date AS parsed_date,
       coalesce(date_shape IN ('dd/MM/yyyy', 'MM-dd-yyyy') AND day(transaction_date) <= 12
                AND day(transaction_date) <> month(transaction_date), false) AS could_swap,
       sum(copies)::BIGINT AS row_count
FROM {{ cleaning.typed_rows }}
GROUP BY ALL

SELECT transaction_id, field_name, cleaned_value,
       if(field_name = 'transaction_time', 'not_a_time', 'too_long') AS fault,
       sum(copies)::BIGINT AS row_count
FROM {{ cleaning.typed_rows }}
UNPIVOT (cleaned_value FOR field_name IN (
    customer_name, account_type, transaction_time, transaction_type, category, city, payment_mode,
    status))
WHERE CASE field_name
      WHEN 'transaction_time'
          THEN NOT regexp_full_match(cleaned_value, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
      WHEN 'customer_name' THEN length(cleaned_value) > 80
      WHEN 'city' THEN length(cleaned_value) > 40
      WHEN 'category' THEN length(cleaned_value) > 30
      ELSE length(cleaned_value) > 20 END
GROUP BY ALL

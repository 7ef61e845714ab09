SELECT raw.customer_name AS raw_name, customer_name AS cleaned_name,
       sum(copies)::BIGINT AS row_count
FROM {{ cleaning.typed_rows }}
WHERE raw.customer_name IS DISTINCT FROM customer_name
GROUP BY ALL

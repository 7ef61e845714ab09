SELECT regexp_replace(amount_text, '[0-9]+', '9', 'g') AS amount_shape,
       sum(copies)::BIGINT AS row_count,
       sum(if(amount IS NULL, copies, 0))::BIGINT AS unreadable_count,
       min(amount) AS least_amount, max(amount) AS greatest_amount
FROM {{ cleaning.typed_rows }}
GROUP BY ALL

-- Every raw value of the text columns, with its trimmed, listed and title-cased forms.
WITH counted AS (
    SELECT field_name, raw_value, count(*) AS row_count,
           nullif(regexp_replace(raw_value,
                                 '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'), '') AS trimmed
    FROM {{ cleaning.raw_rows }}
    UNPIVOT INCLUDE NULLS (raw_value FOR field_name IN (
        account_type, category, city, payment_mode, status, customer_name, transaction_type))
    GROUP BY field_name, raw_value
)
SELECT counted.*, canonical,
       array_to_string([CASE WHEN regexp_matches(run, '\pL')
                             THEN upper(run[1]) || lower(run[2:]) ELSE run END
                        FOR run IN regexp_extract_all(trimmed, '\pL+|\PL+')], '') AS titled
FROM counted
LEFT JOIN spelling_rules AS listed
       ON listed.field_name = counted.field_name AND spelling = lower(trimmed)

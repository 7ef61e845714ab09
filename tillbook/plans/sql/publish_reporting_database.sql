WITH inserted AS {{ plans.insert_ignore_transactions }}
SELECT stage, object_name, row_count, amount::DECIMAL(22, 2) AS total_amount
FROM (
    SELECT 'published' AS stage, * FROM {{ plans.published_objects }}
    UNION ALL (
        WITH bank_transactions AS (FROM inserted)
        SELECT 'after_insert', * FROM {{ plans.published_objects }}
    )
)

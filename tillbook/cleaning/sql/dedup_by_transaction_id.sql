SELECT id AS transaction_id, versions.* EXCLUDE (id, copies, transaction_id),
       (sum(copies) OVER (PARTITION BY id))::BIGINT AS row_count,
       count(*) OVER (PARTITION BY id) AS version_count
FROM (SELECT transaction_id AS id, copies, unnest(raw) FROM {{ cleaning.trimmed_rows }}) AS versions
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY [coalesce(cell, '') FOR cell IN [
        versions.transaction_id, customer_id, customer_name, account_type, transaction_date,
        transaction_time, transaction_type, category, amount, balance_after_transaction, city,
        payment_mode, status]]) = 1

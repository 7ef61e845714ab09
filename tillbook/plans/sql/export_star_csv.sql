WITH records AS (
    SELECT 'branches' AS file_kind, [unpack(COLUMNS(*)::VARCHAR)] AS cells FROM bank_branches
    UNION ALL SELECT 'customers', [unpack(COLUMNS(*)::VARCHAR)] FROM bank_customers
    UNION ALL SELECT 'transactions', [unpack(COLUMNS(*)::VARCHAR)] FROM bank_transactions
)
SELECT file_kind, cells[1] AS record_key,
       array_to_string([if(regexp_matches(cell, '[",\r\n]'),
                           '"' || replace(cell, '"', '""') || '"', coalesce(cell, ''))
                        FOR cell IN cells], ',') AS line_text
FROM records

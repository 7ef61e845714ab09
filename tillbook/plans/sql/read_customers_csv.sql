SELECT file_name, line_no, f[1] AS customer_id, f[2] AS customer_name,
       TRY_CAST(regexp_extract(f[3], '^[+-]?\d+$') AS INT) AS age,
       f[4] AS gender, f[5] AS city, f[6] AS branch_code, f[7] AS account_type,
       TRY_CAST(round(TRY_CAST(regexp_extract(coalesce(f[8], '0'), '^[+-]?(\d+\.?\d*|\.\d+)$')
                               AS DECIMAL(38, 20)), 2) AS DECIMAL(12, 2)) AS opening_balance
FROM {{ plans.csv_records }}
WHERE file_kind = 'customers' AND list_count([f[1], f[2], f[5], f[7]]) = 4
  AND (age IS NULL) = (f[3] IS NULL) AND opening_balance IS NOT NULL

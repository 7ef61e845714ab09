SELECT field_name, raw_value,
       CASE WHEN trimmed IS NOT NULL THEN coalesce(canonical, titled)
            WHEN field_name = 'category' THEN 'Uncategorized'
            WHEN field_name IN ('payment_mode', 'status') THEN 'Unknown' END AS cleaned_value,
       CASE WHEN trimmed IS NULL THEN 'default'
            WHEN canonical IS NOT NULL THEN 'rule' ELSE 'title_case' END AS resolved_by,
       row_count
FROM {{ cleaning.spellings }}
WHERE field_name NOT IN ('customer_name', 'transaction_type')

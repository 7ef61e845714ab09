SELECT coalesce(sum(copies), 0)::BIGINT AS raw_rows,
       raw_rows - count(*) AS duplicates_removed,
       count(*) FILTER (read_amount IS NULL) AS missing_amount_imputed,
       count(*) FILTER (account_type = 'Credit Card' AND balance < 0) AS negative_balances_fixed,
       count(*) FILTER (is_outlier = 1) AS outliers_flagged
FROM {{ cleaning.cleaned_rows }}

WITH refreshed AS (
    SELECT strftime(transaction_date, '%Y-%m') AS month, region, category,
           count(*) AS transaction_count, sum(amount)::DECIMAL(22, 2) AS total_spend
    FROM {{ plans.upsert_transactions }} JOIN {{ reports.customers_with_region }} USING (customer_id)
    WHERE transaction_type = 'Debit' AND is_outlier = 0 AND branch_code IS NOT NULL
    GROUP BY ALL
)
SELECT refreshed.*,
       CASE WHEN posted.month IS NULL THEN 'new'
            WHEN posted.transaction_count = refreshed.transaction_count
             AND posted.total_spend IS NOT DISTINCT FROM refreshed.total_spend THEN 'same'
            ELSE 'changed' END AS change_kind
FROM refreshed
LEFT JOIN {{ reports.monthly_region_summary }} AS posted
       ON posted.month = refreshed.month AND posted.region = refreshed.region
      AND posted.category IS NOT DISTINCT FROM refreshed.category

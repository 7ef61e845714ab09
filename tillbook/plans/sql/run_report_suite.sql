SELECT 'monthly_spend_by_category' AS report, count(*) AS row_count
FROM {{ reports.monthly_spend_by_category }}
UNION ALL SELECT 'top_customers_by_net_change', count(*) FROM {{ reports.top_customers_by_net_change }}
UNION ALL SELECT 'branch_volume', count(*) FROM {{ reports.branch_volume }}
UNION ALL SELECT 'status_share', count(*) FROM {{ reports.status_share }}
UNION ALL SELECT 'running_balance', count(*) FROM {{ reports.running_balance }}
UNION ALL SELECT 'top_spender_ranks', count(*) FROM {{ reports.top_spender_ranks }}
UNION ALL SELECT 'monthly_spend_growth', count(*) FROM {{ reports.monthly_spend_growth }}
UNION ALL SELECT 'top_customers_by_spend', count(*) FROM {{ reports.top_customers_by_spend }}
UNION ALL SELECT 'busiest_customers', count(*) FROM {{ reports.busiest_customers }}
UNION ALL SELECT 'monthly_region_summary', count(*) FROM {{ reports.monthly_region_summary }}
UNION ALL SELECT 'top_region_categories', count(*) FROM {{ reports.top_region_categories }}
UNION ALL SELECT 'customer_spend_summary', count(*) FROM {{ reports.customer_spend_summary }}

WITH ranked (report, cells, place) AS (
    SELECT 'running_balance', [unpack(COLUMNS(* EXCLUDE transaction_time)::VARCHAR)],
           rank() OVER (ORDER BY customer_id, transaction_date, transaction_time NULLS FIRST)
    FROM {{ reports.running_balance }}
    JOIN (SELECT transaction_id, transaction_time FROM bank_transactions) USING (transaction_id)
    UNION ALL
    SELECT 'staging_outliers', [unpack(COLUMNS(*)::VARCHAR)],
           rank() OVER (ORDER BY parsed_amount DESC)
    FROM {{ quality.staging_outliers }}
    UNION ALL
    SELECT 'monthly_spend_by_category', [unpack(COLUMNS(*)::VARCHAR)],
           rank() OVER (ORDER BY month, total_spend DESC)
    FROM {{ reports.monthly_spend_by_category }}
    UNION ALL
    SELECT 'top_customers_by_net_change', [unpack(COLUMNS(*)::VARCHAR)],
           rank() OVER (ORDER BY net_change DESC, customer_id, customer_name)
    FROM {{ reports.top_customers_by_net_change }}
    UNION ALL
    SELECT 'branch_volume', [unpack(COLUMNS(*)::VARCHAR)],
           rank() OVER (ORDER BY transaction_count DESC)
    FROM {{ reports.branch_volume }}
    UNION ALL
    SELECT 'status_share', [unpack(COLUMNS(*)::VARCHAR)],
           rank() OVER (ORDER BY transaction_count DESC)
    FROM {{ reports.status_share }}
    UNION ALL
    SELECT 'top_spender_ranks', [unpack(COLUMNS(*)::VARCHAR)],
           rank() OVER (ORDER BY spend_rank, customer_id, customer_name)
    FROM {{ reports.top_spender_ranks }}
    UNION ALL
    SELECT 'monthly_spend_growth', [unpack(COLUMNS(*)::VARCHAR)],
           rank() OVER (ORDER BY month)
    FROM {{ reports.monthly_spend_growth }}
    UNION ALL
    SELECT 'top_customers_by_spend', [unpack(COLUMNS(*)::VARCHAR)],
           rank() OVER (ORDER BY total_spend DESC, customer_id)
    FROM {{ reports.top_customers_by_spend }}
    UNION ALL
    SELECT 'busiest_customers', [unpack(COLUMNS(*)::VARCHAR)],
           rank() OVER (ORDER BY transaction_count DESC, customer_id)
    FROM {{ reports.busiest_customers }}
    UNION ALL
    SELECT 'top_region_categories', [unpack(COLUMNS(*)::VARCHAR)],
           rank() OVER (ORDER BY total_spend DESC, region, category NULLS FIRST)
    FROM {{ reports.top_region_categories }}
    UNION ALL
    SELECT 'highest_spenders', [unpack(COLUMNS(*)::VARCHAR)],
           rank() OVER (ORDER BY total_spend DESC, customer_id)
    FROM {{ reports.highest_spenders }}
), records AS (
    SELECT *, array_to_string([if(regexp_matches(cell, '[",\r\n]'),
                                  '"' || replace(cell, '"', '""') || '"', coalesce(cell, ''))
                               FOR cell IN cells], ',') AS line_text
    FROM ranked
)
SELECT report, row_number() OVER (PARTITION BY report ORDER BY place, line_text) AS line_no, line_text
FROM records

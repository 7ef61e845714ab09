SELECT * FROM {{ reports.monthly_region_summary }}
WHERE month = '2024-12'
ORDER BY total_spend DESC NULLS LAST, region, category NULLS FIRST LIMIT 5

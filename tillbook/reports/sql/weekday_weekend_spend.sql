WITH calendar AS (
    SELECT calendar_date, if(is_weekend, 'weekend', 'weekday') AS day_type,
           (count(*) OVER (PARTITION BY is_weekend))::INT AS calendar_days
    FROM {{ reports.calendar }}
)
SELECT category, day_type, count(*) AS transaction_count, sum(amount)::DECIMAL(22, 2) AS total_spend,
       calendar_days, total_spend::DOUBLE / calendar_days AS spend_per_day
FROM {{ reports.spend }} JOIN calendar ON transaction_date = calendar_date
GROUP BY category, day_type, calendar_days

WITH events AS (
    SELECT DISTINCT transaction_id, transaction_date + transaction_time::TIME AS moment,
           payment_mode, status
    FROM incoming_transactions
    WHERE transaction_id IS NOT NULL AND received_at <= moment + INTERVAL 24 HOURS
)
SELECT date_trunc('hour', moment) AS hour_start, payment_mode, count(*) AS event_count,
       count(*) FILTER (status = 'Failed') AS failed_count,
       count(*) FILTER (status = 'Pending') AS pending_count,
       failed_count / event_count AS failed_rate
FROM events GROUP BY hour_start, payment_mode

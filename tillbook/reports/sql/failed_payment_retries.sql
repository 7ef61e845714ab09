WITH timed AS (FROM {{ reports.facts }} WHERE moment IS NOT NULL AND amount IS NOT NULL)
SELECT failure.transaction_id, failure.customer_id, failure.payment_mode, failure.amount,
       retry.transaction_id AS retry_id,
       date_diff('second', failure.moment, retry.moment) AS seconds_to_retry
FROM (FROM timed WHERE status = 'Failed') AS failure
LEFT JOIN (FROM timed WHERE status = 'Success') AS retry
       ON retry.customer_id = failure.customer_id AND retry.amount = failure.amount
      AND retry.transaction_type IS NOT DISTINCT FROM failure.transaction_type
      AND retry.moment BETWEEN failure.moment AND failure.moment + INTERVAL 1 HOUR
QUALIFY row_number() OVER (
    PARTITION BY failure.transaction_id ORDER BY retry.moment, retry.transaction_id) = 1

WITH timed AS (
    SELECT *, date_trunc('hour', moment) AS hour, avg(failed) OVER (PARTITION BY payment_mode) AS p
    FROM {{ reports.facts }} WHERE moment IS NOT NULL AND payment_mode IS NOT NULL
), bad AS (
    SELECT payment_mode, hour FROM timed GROUP BY payment_mode, hour, p
    HAVING sum(failed) >= 2 AND sum(failed) > count(*) * p + 3 * sqrt(count(*) * p * (1 - p)) + 1e-9
), starts AS (
    SELECT payment_mode, hour AS started_at FROM bad
    EXCEPT SELECT payment_mode, hour + INTERVAL 1 HOUR FROM bad
)
SELECT starts.payment_mode, started_at, max(hour) + INTERVAL 1 HOUR AS ended_at,
       count(*) AS transaction_count, sum(failed)::BIGINT AS failed_count, sum(p) AS expected_failures,
       count(DISTINCT customer_id) FILTER (failed = 1) AS customers_affected,
       (sum(amount) FILTER (failed = 1))::DECIMAL(22, 2) AS failed_amount
FROM (FROM timed SEMI JOIN bad USING (payment_mode, hour)) AS hit
ASOF JOIN starts ON hit.payment_mode = starts.payment_mode AND hour >= started_at
GROUP BY ALL

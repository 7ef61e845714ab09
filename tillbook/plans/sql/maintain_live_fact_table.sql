WITH versions AS (
    SELECT transaction_id, DATE '0001-01-01' AS delivery, month, amount FROM {{ reports.facts }}
    UNION ALL
    SELECT transaction_id, date_trunc('week', received_at)::DATE AS delivery,
           strftime(transaction_date, '%Y-%m'), amount
    FROM {{ cleaning.admitted_arrivals }}
    QUALIFY from_last = min(from_last) OVER (PARTITION BY transaction_id, delivery)
), lives AS (
    SELECT *, lag(month) OVER turns AS old_month, lead(delivery) OVER turns AS replaced_by
    FROM versions WINDOW turns AS (PARTITION BY transaction_id ORDER BY delivery)
), touched AS (
    SELECT delivery, shown, count(*) FILTER (old_month IS NULL) AS rows_added,
           count(*) FILTER (old_month = month) AS rows_replaced,
           count(*) FILTER (old_month <> shown) AS rows_moved_in,
           count(*) FILTER (month <> shown) AS rows_moved_out
    FROM (SELECT *, unnest(list_distinct([month, old_month])) AS shown FROM lives)
    WHERE delivery > DATE '0001-01-01'
    GROUP BY ALL
)
SELECT touched.delivery, shown AS month, rows_added, rows_replaced, rows_moved_in, rows_moved_out,
       count(transaction_id) AS row_count, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM touched
LEFT JOIN lives ON lives.month = shown AND lives.delivery <= touched.delivery
               AND touched.delivery < coalesce(replaced_by, DATE '9999-12-31')
GROUP BY ALL

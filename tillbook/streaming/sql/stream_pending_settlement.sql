WITH arrivals AS (
    SELECT *, row_number() OVER (ORDER BY received_at, arrival_id) AS turn
    FROM incoming_transactions WHERE transaction_id IS NOT NULL
), pending AS (
    FROM arrivals WHERE status = 'Pending' QUALIFY turn = min(turn) OVER (PARTITION BY transaction_id)
)
SELECT pending.transaction_id, pending.payment_mode, pending.received_at AS pending_at,
       coalesce(settled.status, 'Open') AS outcome, settled.received_at AS settled_at,
       (epoch_us(settled_at) - epoch_us(pending_at)) // 1000000 AS wait_seconds
FROM pending
LEFT JOIN arrivals AS settled
       ON settled.transaction_id = pending.transaction_id AND settled.turn > pending.turn
      AND settled.status IN ('Success', 'Failed')
QUALIFY row_number() OVER (PARTITION BY pending.transaction_id ORDER BY settled.turn) = 1

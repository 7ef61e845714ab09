SELECT transaction_id, arrival_id, received_at, customer_id, amount, branch_code, region
FROM incoming_transactions LEFT JOIN {{ reports.customers_with_region }} USING (customer_id)
WHERE transaction_id IS NOT NULL AND amount > 1000000
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, arrival_id) = 1

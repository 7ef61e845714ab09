SELECT category,
       nullif(count(*) FILTER (status = 'Success'), 0) AS success_count,
       nullif(count(*) FILTER (status = 'Failed'), 0) AS failed_count,
       nullif(count(*) FILTER (status = 'Pending'), 0) AS pending_count,
       nullif(count(*) FILTER (other), 0) AS other_count,
       (sum(amount) FILTER (status = 'Success'))::DECIMAL(22, 2) AS success_amount,
       (sum(amount) FILTER (status = 'Failed'))::DECIMAL(22, 2) AS failed_amount,
       (sum(amount) FILTER (status = 'Pending'))::DECIMAL(22, 2) AS pending_amount,
       (sum(amount) FILTER (other))::DECIMAL(22, 2) AS other_amount
FROM (SELECT *, (status IN ('Success', 'Failed', 'Pending')) IS NOT TRUE AS other
      FROM bank_transactions)
GROUP BY category

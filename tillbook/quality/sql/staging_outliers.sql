SELECT transaction_id, customer_id, category, amount, parsed_amount
FROM raw_transactions_staging
JOIN (SELECT DISTINCT raw.amount AS written, amount AS parsed_amount FROM {{ cleaning.typed_rows }})
  ON amount = written
WHERE parsed_amount > 1000000

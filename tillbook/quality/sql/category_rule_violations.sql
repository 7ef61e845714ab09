SELECT transaction_id, category, posted.transaction_type, payment_mode,
       listed.transaction_type AS expected_type,
       posted.transaction_type IS NOT NULL AND posted.transaction_type <> expected_type AS wrong_type,
       payment_mode IS NOT NULL AND payment_mode <> 'Unknown'
           AND NOT list_contains(payment_modes, payment_mode) AS wrong_mode
FROM bank_transactions AS posted JOIN category_rules AS listed USING (category)
WHERE wrong_type OR wrong_mode

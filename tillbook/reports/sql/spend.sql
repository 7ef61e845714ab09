-- The rows that count as spend.
SELECT * FROM {{ reports.facts }} WHERE transaction_type = 'Debit' AND is_outlier = 0

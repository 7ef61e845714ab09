-- The raw export with empty text as null.
SELECT nullif(COLUMNS('(.*)'), '') AS "\1" FROM raw_transactions_staging

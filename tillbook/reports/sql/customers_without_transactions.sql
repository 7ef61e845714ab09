SELECT customer_id, customer_name, account_type, opening_balance, branch_code, region
FROM {{ reports.customers_with_region }} ANTI JOIN bank_transactions USING (customer_id)

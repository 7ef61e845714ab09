SELECT bank_customers.*, region FROM bank_customers LEFT JOIN bank_branches USING (branch_code)

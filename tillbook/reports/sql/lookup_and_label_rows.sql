SELECT transaction_id, customer_id,
       coalesce((SELECT arg_min(master.customer_name, master.customer_id) FROM bank_customers AS master
                 WHERE lower(master.customer_id) = lower(staged.customer_id)),
                'Not found') AS looked_up_name,
       amount, if(amount > 1000000, 'Outlier', 'OK') AS amount_label
FROM (SELECT *, unnest(range(copies)) FROM {{ cleaning.typed_rows }}) AS staged

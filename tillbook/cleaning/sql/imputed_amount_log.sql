SELECT transaction_id, category, amount_text AS raw_amount, amount AS imputed_amount,
       if(category_median IS NULL, 'overall', 'category') AS median_source
FROM {{ cleaning.cleaned_rows }}
WHERE read_amount IS NULL

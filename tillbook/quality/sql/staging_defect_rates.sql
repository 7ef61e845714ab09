WITH marked AS (
    SELECT copies, copies - 1 AS duplicate_row,
           if(texts.category IS NULL, copies, 0) AS missing_category,
           if(texts.payment_mode IS NULL, copies, 0) AS missing_payment_mode,
           if(texts.amount IS NULL, copies, 0) AS missing_amount,
           if(regexp_full_match(date_text, '\d{4}-\d\d-\d\d'), 0, copies) AS non_iso_date,
           if(regexp_matches(texts.amount, '[₹,]'), copies, 0) AS text_amount,
           if(typed.amount > 1000000, copies, 0) AS outlier_amount,
           if(canonical <> texts.account_type, copies, 0) AS account_variant,
           if(canonical = 'Credit Card' AND balance < 0, copies, 0) AS negative_card_balance
    FROM {{ cleaning.typed_rows }} AS typed
    JOIN {{ cleaning.trimmed_rows }} AS texts USING (raw, copies)
    LEFT JOIN spelling_rules ON field_name = 'account_type' AND spelling = lower(texts.account_type)
)
SELECT defect, row_count,
       ((20000 * row_count + copies) // nullif(2 * copies, 0) * 0.01)::DECIMAL(5, 2) AS percentage
FROM (SELECT coalesce(sum(COLUMNS(*)), 0)::BIGINT AS "\0" FROM marked)
UNPIVOT (row_count FOR defect IN (COLUMNS(* EXCLUDE (copies))))

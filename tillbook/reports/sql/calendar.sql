SELECT calendar_date, strftime(calendar_date, '%Y-%m') AS month,
       quarter(calendar_date)::INT AS quarter_of_year, isodow(calendar_date)::INT AS day_of_week,
       day_of_week > 5 AS is_weekend
FROM (SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))
                 ::DATE AS calendar_date
      FROM bank_transactions)

SELECT month_end, currency, max(date) AS rate_date, arg_max(rate_to_usd, date) AS rate_to_usd,
       month_end - max(date) AS age_days
FROM (SELECT last_day(unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH)))
             AS month_end
      FROM currency_rates)
JOIN currency_rates ON date <= month_end
GROUP BY month_end, currency

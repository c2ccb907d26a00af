SELECT *, false AS inserted FROM currency_rates
UNION ALL
SELECT date, currency, arg_min(rate_to_usd, seq_no), true
FROM (SELECT seq_no, date, currency[:3] AS currency, rate_to_usd FROM rate_feed f
      WHERE date IS NOT NULL AND rate_to_usd IS NOT NULL AND length(rtrim(f.currency, ' ')) <= 3)
ANTI JOIN currency_rates USING (date, currency)
GROUP BY date, currency

SELECT currency, date AS rate_date, rate_to_usd, seq_no
FROM (FROM currency_rates UNION ALL BY NAME FROM rate_feed WHERE COLUMNS(*) IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY currency ORDER BY date DESC, seq_no NULLS FIRST) = 1

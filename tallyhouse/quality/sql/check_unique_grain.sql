SELECT date, currency, count(*) AS n, count(DISTINCT rate_to_usd) AS distinct_rates,
       min(rate_to_usd) AS min_rate, max(rate_to_usd) AS max_rate
FROM (FROM currency_rates UNION ALL BY NAME FROM rate_feed)
GROUP BY ALL HAVING count(*) > 1

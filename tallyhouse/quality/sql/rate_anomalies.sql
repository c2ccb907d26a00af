SELECT currency, date, 'non_positive' AS rule, rate_to_usd, NULL::DATE AS previous_date,
       NULL::DECIMAL(18, 6) AS previous_rate
FROM currency_rates WHERE rate_to_usd <= 0
UNION ALL
SELECT r.currency, r.date, 'gap', r.rate_to_usd, p.date, p.rate_to_usd
FROM currency_rates r ASOF JOIN currency_rates p ON p.currency = r.currency AND p.date < r.date
WHERE r.date - p.date > 4
UNION ALL
SELECT r.currency, r.date, 'jump', r.rate_to_usd, p.date, p.rate_to_usd
FROM currency_rates r
ASOF JOIN (FROM currency_rates WHERE rate_to_usd > 0) p ON p.currency = r.currency AND p.date < r.date
WHERE r.rate_to_usd > 0 AND abs(r.rate_to_usd::DECIMAL(30, 6) - p.rate_to_usd) * 5 > p.rate_to_usd

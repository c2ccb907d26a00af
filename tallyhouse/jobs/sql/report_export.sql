-- uses: monthly_dynamics, by_country
SELECT 'monthly_dynamics' AS report, month::VARCHAR AS label, row_number() OVER (ORDER BY month) AS place,
       total_deposits_usd, total_withdrawals_usd, total_bets_usd
FROM monthly_dynamics
UNION ALL
SELECT 'by_country', country, place, total_deposits_usd, total_withdrawals_usd, total_bets_usd FROM by_country

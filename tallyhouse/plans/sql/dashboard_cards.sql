-- uses: monthly_summary, by_country
SELECT 'month_card' AS card, month, NULL::VARCHAR AS country, total_deposits_usd AS deposits,
       total_withdrawals_usd AS withdrawals, total_bets_usd AS bets
FROM monthly_summary
UNION ALL
SELECT 'country_card', NULL, country, total_deposits_usd, total_withdrawals_usd, total_bets_usd FROM by_country

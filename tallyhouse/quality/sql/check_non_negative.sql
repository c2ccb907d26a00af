-- uses: monthly_summary
SELECT month, country, column_name, total_usd
FROM (UNPIVOT monthly_summary ON total_deposits_usd, total_withdrawals_usd, total_bets_usd
      INTO NAME column_name VALUE total_usd)
WHERE total_usd < 0

-- uses: contributions
SELECT month, month::TIMESTAMP AS month_ts, sum(deposited) AS total_deposits_usd,
       sum(withdrawn) AS total_withdrawals_usd, sum(staked) AS total_bets_usd
FROM contributions GROUP BY month

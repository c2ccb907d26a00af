-- uses: contributions
SELECT country, sum(deposited) AS total_deposits_usd, sum(withdrawn) AS total_withdrawals_usd,
       sum(staked) AS total_bets_usd, rank() OVER (ORDER BY sum(deposited) DESC) AS place
FROM contributions GROUP BY country

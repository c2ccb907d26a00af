-- uses: contributions
SELECT month, country, registration_type,
       sum(deposited) AS total_deposits_usd, sum(withdrawn) AS total_withdrawals_usd,
       sum(staked) AS total_bets_usd, count(*) AS txn_cnt, count(DISTINCT player_id) AS active_players
FROM contributions
GROUP BY CUBE (month, country, registration_type)
HAVING count(*) > 0

-- uses: contributions
SELECT p.id AS player_id, p.country, p.registration_type,
       coalesce(sum(deposited), 0) AS total_deposits_usd, coalesce(sum(withdrawn), 0) AS total_withdrawals_usd,
       coalesce(sum(staked), 0) AS total_bets_usd, coalesce(sum(deposited - withdrawn), 0) AS net_usd,
       count(*) FILTER (is_deposit = 1) AS deposits_cnt, count(*) FILTER (is_withdrawal = 1) AS withdrawals_cnt,
       count(*) FILTER (is_bet = 1) AS bets_cnt,
       min(txn_date) AS first_date, max(txn_date) AS last_date, count(DISTINCT txn_date) AS active_days
FROM players p LEFT JOIN contributions t ON t.player_id = p.id
GROUP BY ALL

-- uses: contributions
SELECT d.country, d.txn_date,
       sum(deposited - withdrawn) FILTER (t.txn_date = d.txn_date) AS net_usd,
       sum(deposited - withdrawn) FILTER (t.txn_date > d.txn_date - 7) AS net_7d_usd,
       sum(deposited - withdrawn) AS net_30d_usd,
       count(DISTINCT player_id) AS active_players_30d
FROM (SELECT DISTINCT country, txn_date FROM contributions) d
JOIN contributions t ON t.country = d.country AND t.txn_date BETWEEN d.txn_date - 29 AND d.txn_date
GROUP BY ALL

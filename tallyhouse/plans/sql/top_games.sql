-- uses: contributions
SELECT month, country, game_id, game_name, provider_name, sum(staked) AS total_bets_usd, count(*) AS bets_cnt,
       count(DISTINCT player_id) AS players_cnt,
       rank() OVER (PARTITION BY month, country ORDER BY sum(staked) DESC) AS place
FROM contributions t
LEFT JOIN games_map g ON g.id = t.game_id
LEFT JOIN providers_map p ON p.id = g.provider_id
WHERE kind = 'bet'
GROUP BY month, country, game_id, game_name, provider_name
QUALIFY place <= 10

WITH starts AS (
    SELECT player_id, game_date AS start_date FROM games
    EXCEPT
    SELECT player_id, game_date + 1 FROM games
)
SELECT g.player_id, start_date, max(game_date) AS end_date, count(DISTINCT game_date) AS streak_days,
       count(*) AS bets_cnt, count(DISTINCT game_id) AS games_cnt
FROM games g ASOF JOIN starts s ON s.player_id = g.player_id AND s.start_date <= g.game_date
GROUP BY ALL

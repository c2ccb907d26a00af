-- uses: transactions
WITH children AS (
    SELECT if(kind = 'bet', 'games', kind || 's') AS table_name, id, player_id, provider_id, game_id FROM transactions
    UNION ALL
    SELECT 'games_map', id, NULL, provider_id, NULL FROM games_map
), parents AS (
    SELECT 'player_id' AS column_name, id AS missing_id FROM players
    UNION ALL SELECT 'provider_id', id FROM providers_map
    UNION ALL SELECT 'game_id', id FROM games_map
)
SELECT table_name, id, column_name, missing_id
FROM (UNPIVOT children ON player_id, provider_id, game_id INTO NAME column_name VALUE missing_id)
ANTI JOIN parents USING (column_name, missing_id)

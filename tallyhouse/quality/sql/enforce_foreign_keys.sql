-- uses: new_transactions, insert_players_if_absent
SELECT kind, id, 'player_id' AS column_name, seq_no, player_id AS missing_id
FROM new_transactions WHERE player_id NOT IN (SELECT id FROM insert_players_if_absent)
UNION ALL
SELECT kind, id, 'provider_id', seq_no, provider_id
FROM new_transactions WHERE provider_id NOT IN (SELECT id FROM providers_map)
UNION ALL
SELECT kind, id, 'game_id', seq_no, game_id
FROM new_transactions WHERE kind = 'bet' AND game_id NOT IN (SELECT id FROM games_map)

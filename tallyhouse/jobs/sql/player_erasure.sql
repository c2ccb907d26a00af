-- uses: transactions
WITH erased AS (SELECT DISTINCT player_id FROM erasure_requests WHERE player_id IS NOT NULL)
SELECT kind, t.id, if(e.player_id IS NULL, t.player_id, NULL) AS player_id, e.player_id IS NOT NULL AS anonymised,
       txn_date AS row_date, country, NULL::VARCHAR AS registration_type, provider_id, amount, currency, game_id
FROM transactions t
LEFT JOIN erased e ON e.player_id = t.player_id
LEFT JOIN players p ON p.id = t.player_id
UNION ALL
SELECT 'player', id, id, false, registration_date, country, registration_type, NULL, NULL, NULL, NULL
FROM players ANTI JOIN erased ON player_id = id

-- uses: transactions
SELECT table_name, id, count(*) AS row_cnt, bool_or(is_stored) AS is_stored
FROM (
    SELECT 'players' AS table_name, id, true AS is_stored FROM players
    UNION ALL SELECT 'players', id, false FROM player_feed
    UNION ALL SELECT if(kind = 'bet', 'games', kind || 's'), id, true FROM transactions
    UNION ALL SELECT if(kind = 'bet', 'games', kind || 's'), id, false FROM txn_feed
    WHERE kind IN ('deposit', 'withdrawal', 'bet')
)
WHERE id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1

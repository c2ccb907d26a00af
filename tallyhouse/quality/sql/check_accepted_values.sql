WITH found AS (
    SELECT 'players' AS table_name, 'country' AS column_name, country AS bad_value FROM players
    UNION ALL SELECT 'players', 'registration_type', registration_type FROM players
    UNION ALL SELECT 'player_feed', 'country', country FROM player_feed
    UNION ALL SELECT 'player_feed', 'registration_type', registration_type FROM player_feed
    UNION ALL SELECT 'currency_rates', 'currency', currency FROM currency_rates
    UNION ALL SELECT 'deposits', 'currency', currency FROM deposits
    UNION ALL SELECT 'withdrawals', 'currency', currency FROM withdrawals
    UNION ALL SELECT 'games', 'currency', currency FROM games
    UNION ALL SELECT 'txn_feed', 'currency', currency FROM txn_feed
    UNION ALL SELECT 'rate_feed', 'currency', currency FROM rate_feed
)
SELECT *, count(*) AS row_cnt
FROM found
WHERE CASE column_name WHEN 'country' THEN bad_value NOT IN ('DE', 'FR', 'IN', 'RU', 'UK', 'US')
                       WHEN 'currency' THEN bad_value NOT IN ('USD', 'EUR', 'GBP', 'RUB')
                       ELSE bad_value NOT IN ('premium', 'standard', 'vip') END
GROUP BY ALL

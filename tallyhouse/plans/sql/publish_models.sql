-- uses: stg_deposits, stg_withdrawals, stg_games, monthly_summary
SELECT 'monthly_summary' AS model, count(*) AS row_count, min(month) AS first_date, max(month) AS last_date,
       coalesce(sum(net_usd), 0) AS total_usd
FROM monthly_summary
UNION ALL SELECT 'stg_providers_map', count(*), NULL, NULL, NULL FROM providers_map
UNION ALL SELECT 'stg_games_map', count(*), NULL, NULL, NULL FROM games_map
UNION ALL SELECT 'stg_players', count(*), min(registration_date), max(registration_date), NULL FROM players
UNION ALL SELECT 'stg_currency_rates', count(*), min(date), max(date), NULL FROM currency_rates
UNION ALL
SELECT 'stg_deposits', count(*), min(txn_date), max(txn_date), coalesce(sum(amount_usd), 0) FROM stg_deposits
UNION ALL
SELECT 'stg_withdrawals', count(*), min(txn_date), max(txn_date), coalesce(sum(amount_usd), 0) FROM stg_withdrawals
UNION ALL
SELECT 'stg_games', count(*), min(txn_date), max(txn_date), coalesce(sum(amount_usd), 0) FROM stg_games

-- uses: check_relationships, check_not_null_usd, check_accepted_values, monthly_summary
WITH ids AS (
    SELECT 'stg_players' AS model, list(id) AS ids FROM players
    UNION ALL SELECT 'stg_providers_map', list(id) FROM providers_map
    UNION ALL SELECT 'stg_games_map', list(id) FROM games_map
    UNION ALL SELECT 'stg_deposits', list(id) FROM deposits
    UNION ALL SELECT 'stg_withdrawals', list(id) FROM withdrawals
    UNION ALL SELECT 'stg_games', list(id) FROM games
), id_counts AS (
    SELECT model, id, count(*) AS n FROM (SELECT model, unnest(ids) AS id FROM ids) GROUP BY ALL
), mart_totals AS (
    SELECT column_name, month, CASE column_name WHEN 'total_deposits_usd' THEN total_deposits_usd
                               WHEN 'total_bets_usd' THEN total_bets_usd ELSE total_withdrawals_usd END AS usd
    FROM (VALUES ('total_deposits_usd'), ('total_withdrawals_usd'), ('total_bets_usd')) totals (column_name)
    LEFT JOIN monthly_summary ON true
), results (model, column_name, check_name, failures) AS (
    SELECT model, 'id', 'not_null', coalesce(sum(n) FILTER (id IS NULL), 0)
    FROM ids LEFT JOIN id_counts USING (model) GROUP BY model
    UNION ALL SELECT model, 'id', 'unique', count(id) FILTER (n > 1)
    FROM ids LEFT JOIN id_counts USING (model) GROUP BY model
    UNION ALL SELECT 'stg_players', 'country', 'not_null', count(*) - count(country) FROM players
    UNION ALL SELECT 'stg_players', 'registration_type', 'not_null', count(*) - count(registration_type) FROM players
    UNION ALL SELECT 'stg_currency_rates', 'rate_to_usd', 'not_null', count(*) - count(rate_to_usd) FROM currency_rates
    UNION ALL SELECT model, 'amount_usd', 'not_null', count(id)
    FROM (VALUES ('stg_deposits', 'deposit'), ('stg_withdrawals', 'withdrawal'), ('stg_games', 'bet')) v (model, kind)
    LEFT JOIN check_not_null_usd USING (kind) GROUP BY model
    UNION ALL SELECT 'stg_' || table_name, column_name, 'accepted_values', count(bad_value)
    FROM (VALUES ('players', 'country'), ('players', 'registration_type'), ('currency_rates', 'currency'),
                 ('deposits', 'currency')) v (table_name, column_name)
    LEFT JOIN check_accepted_values USING (table_name, column_name) GROUP BY table_name, column_name
    UNION ALL SELECT 'stg_' || table_name, column_name, 'relationships', count(id)
    FROM (VALUES ('deposits', 'player_id'), ('withdrawals', 'player_id'), ('games', 'player_id'),
                 ('games_map', 'provider_id'), ('deposits', 'provider_id'), ('games', 'game_id'))
         v (table_name, column_name)
    LEFT JOIN check_relationships USING (table_name, column_name) GROUP BY table_name, column_name
    UNION ALL SELECT 'monthly_summary', 'month', 'not_null', count(*) - count(month) FROM monthly_summary
    UNION ALL SELECT 'monthly_summary', 'country', 'not_null', count(*) - count(country) FROM monthly_summary
    UNION ALL SELECT 'monthly_summary', column_name, 'not_null', count(month) - count(usd) FROM mart_totals GROUP BY 2
    UNION ALL SELECT 'monthly_summary', column_name, 'non_negative', count(*) FILTER (usd < 0)
    FROM mart_totals GROUP BY 2
    UNION ALL SELECT 'monthly_summary', 'country', 'accepted_values', count(DISTINCT country)
    FROM monthly_summary WHERE country NOT IN ('DE', 'FR', 'IN', 'RU', 'UK', 'US')
    UNION ALL SELECT 'monthly_summary', 'month,country', 'unique_grain', count(*)
    FROM (SELECT month, country FROM monthly_summary GROUP BY ALL HAVING count(*) > 1)
)
SELECT model, column_name, check_name, failures::BIGINT AS failures, failures = 0 AS passed FROM results

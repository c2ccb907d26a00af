WITH totals (table_name, row_count, value_sum, text_length) AS (
    SELECT 'currency_rates', count(*), sum(rate_to_usd), sum(length(currency)) FROM currency_rates
    UNION ALL SELECT 'providers_map', count(*), 0, sum(length(provider_name)) FROM providers_map
    UNION ALL SELECT 'games_map', count(*), 0, sum(length(game_name)) FROM games_map
    UNION ALL SELECT 'players', count(*), 0, sum(length(registration_type || country)) FROM players
    UNION ALL SELECT 'deposits', count(*), sum(amount)::DECIMAL(38, 6), sum(length(currency)) FROM deposits
    UNION ALL SELECT 'withdrawals', count(*), sum(amount)::DECIMAL(38, 6), sum(length(currency)) FROM withdrawals
    UNION ALL SELECT 'games', count(*), sum(amount)::DECIMAL(38, 6), sum(length(currency)) FROM games
)
SELECT table_name, row_count, coalesce(value_sum, 0) AS value_sum, coalesce(text_length, 0)::BIGINT AS text_length
FROM totals

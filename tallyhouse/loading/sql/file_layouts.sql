-- The fields of each file, in order.
SELECT * FROM (VALUES
    ('providers_map', ['id', 'provider_name']),
    ('games_map', ['id', 'game_name', 'provider_id']),
    ('players', ['id', 'registration_date', 'registration_type', 'country']),
    ('currency_rates', ['date', 'currency', 'rate_to_usd']),
    ('deposits', ['id', 'player_id', 'deposit_date', 'provider_id', 'amount', 'currency']),
    ('withdrawals', ['id', 'player_id', 'withdrawal_date', 'provider_id', 'amount', 'currency']),
    ('games', ['id', 'player_id', 'game_date', 'amount', 'currency', 'provider_id', 'game_id'])
) layouts (table_name, column_names)

-- uses: check_relationships, check_accepted_values
WITH results (model, column_name, check_name, failures) AS (
    SELECT 'stg_currency_rates', 'date,currency', 'unique_grain', count(*)
    FROM (SELECT date, currency FROM currency_rates GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'stg_currency_rates', 'rate_to_usd', 'non_negative', count(*)
    FROM currency_rates WHERE rate_to_usd < 0
    UNION ALL SELECT 'stg_deposits', 'amount', 'non_negative', count(*) FROM deposits WHERE amount < 0
    UNION ALL SELECT 'stg_withdrawals', 'amount', 'non_negative', count(*) FROM withdrawals WHERE amount < 0
    UNION ALL SELECT 'stg_games', 'amount', 'non_negative', count(*) FROM games WHERE amount < 0
    UNION ALL SELECT 'stg_' || table_name, column_name, 'accepted_values', count(bad_value)
    FROM (VALUES ('withdrawals', 'currency'), ('games', 'currency')) v (table_name, column_name)
    LEFT JOIN check_accepted_values USING (table_name, column_name) GROUP BY table_name, column_name
    UNION ALL SELECT 'stg_' || table_name, column_name, 'relationships', count(id)
    FROM (VALUES ('withdrawals', 'provider_id'), ('games', 'provider_id')) v (table_name, column_name)
    LEFT JOIN check_relationships USING (table_name, column_name) GROUP BY table_name, column_name
)
SELECT *, failures = 0 AS passed FROM results

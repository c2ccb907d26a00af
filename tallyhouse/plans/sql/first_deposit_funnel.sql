WITH with_deposit AS (
    SELECT p.*, (SELECT min(deposit_date) FROM deposits WHERE player_id = p.id AND deposit_date >= p.registration_date)
                AS deposited_on
    FROM players p
), with_bet AS (
    SELECT p.*, (SELECT min(game_date) FROM games WHERE player_id = p.id AND game_date >= p.deposited_on) AS played_on
    FROM with_deposit p
), with_withdrawal AS (
    SELECT p.*, (SELECT min(withdrawal_date) FROM withdrawals WHERE player_id = p.id AND withdrawal_date >= p.played_on)
                AS withdrew_on
    FROM with_bet p
)
SELECT date_trunc('month', registration_date)::DATE AS cohort_month, registration_type, count(*) AS registered,
       count(deposited_on) AS deposited, count(played_on) AS played, count(withdrew_on) AS withdrew,
       median(deposited_on - registration_date) AS median_days_to_deposit
FROM with_withdrawal GROUP BY ALL

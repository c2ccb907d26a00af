SELECT w.id AS withdrawal_id, w.player_id, w.withdrawal_date, d.id AS deposit_id, d.deposit_date,
       w.withdrawal_date - d.deposit_date AS days_since,
       d.provider_id = w.provider_id AND d.currency = w.currency AS same_route
FROM withdrawals w
ASOF LEFT JOIN (FROM deposits QUALIFY id = max(id) OVER (PARTITION BY player_id, deposit_date)) d
    ON d.player_id = w.player_id AND d.deposit_date <= w.withdrawal_date

-- uses: first_versions
SELECT w.id AS withdrawal_id, w.player_id, w.received_at, w.amount, w.currency
FROM (FROM first_versions WHERE kind = 'withdrawal') w
ASOF JOIN (FROM first_versions WHERE kind = 'deposit') d ON d.player_id = w.player_id AND d.received_at < w.received_at
WHERE w.received_at <= d.received_at + INTERVAL 24 HOURS

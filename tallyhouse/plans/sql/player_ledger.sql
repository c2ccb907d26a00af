-- uses: usd_ledger
SELECT t.*, p.country, p.registration_type, p.registration_date
FROM usd_ledger t JOIN players p ON p.id = t.player_id

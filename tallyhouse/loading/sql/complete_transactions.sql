SELECT * FROM txn_feed
WHERE kind IN ('deposit', 'withdrawal', 'bet')
  AND id IS NOT NULL AND player_id IS NOT NULL AND txn_date IS NOT NULL AND provider_id IS NOT NULL
  AND amount IS NOT NULL AND currency IS NOT NULL AND (kind <> 'bet' OR game_id IS NOT NULL)

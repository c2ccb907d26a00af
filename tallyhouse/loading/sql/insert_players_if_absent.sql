SELECT *, false AS inserted FROM players
UNION ALL
SELECT id, registration_date, registration_type[:20], country[:2], true
FROM player_feed ANTI JOIN players USING (id)
WHERE id IS NOT NULL AND registration_date IS NOT NULL
  AND length(rtrim(registration_type, ' ')) <= 20 AND length(rtrim(country, ' ')) <= 2
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq_no) = 1

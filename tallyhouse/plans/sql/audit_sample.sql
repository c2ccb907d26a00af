-- uses: player_ledger
SELECT kind, id, month, country, player_id, amount, currency, sha256(kind || ':' || id) AS ticket,
       count(*) OVER (PARTITION BY month, country, kind) AS stratum_size
FROM player_ledger
QUALIFY row_number() OVER (PARTITION BY month, country, kind ORDER BY ticket) <= 25

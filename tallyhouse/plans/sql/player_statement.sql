-- uses: usd_ledger
SELECT kind, id, player_id, txn_date, row_number() OVER lines AS line_no, inflow_usd AS signed_usd,
       sum(coalesce(inflow_usd, 0)) OVER lines AS running_net_usd
FROM usd_ledger WHERE kind <> 'bet'
WINDOW lines AS (PARTITION BY player_id ORDER BY txn_date, kind = 'withdrawal', id)

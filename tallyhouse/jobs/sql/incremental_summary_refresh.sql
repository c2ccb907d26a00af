-- uses: insert_if_absent, insert_players_if_absent, insert_rates_if_absent
-- A full rebuild over the merged tables.
WITH transactions AS (FROM insert_if_absent),
     players AS (FROM insert_players_if_absent),
     currency_rates AS (FROM insert_rates_if_absent),
     usd_ledger AS ({usd_ledger}),
     player_ledger AS ({player_ledger}),
     contributions AS ({contributions})
{monthly_summary}

-- uses: first_versions, insert_players_if_absent, insert_rates_if_absent
WITH transactions AS (FROM first_versions),
     players AS (FROM insert_players_if_absent),
     currency_rates AS (FROM insert_rates_if_absent),
     usd_ledger AS ({usd_ledger}),
     player_ledger AS ({player_ledger}),
     contributions AS ({contributions})
{monthly_summary}

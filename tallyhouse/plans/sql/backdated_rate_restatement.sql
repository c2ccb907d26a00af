-- uses: contributions, insert_rates_if_absent
WITH other_rates AS (FROM insert_rates_if_absent)
FROM ({restatement})

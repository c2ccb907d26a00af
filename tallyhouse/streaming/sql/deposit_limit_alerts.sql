-- uses: first_versions
WITH transactions AS (FROM first_versions WHERE kind = 'deposit'), running AS (
    SELECT player_id, month, seq_no, id AS deposit_id, sum(coalesce(amount_usd, 0)) OVER so_far AS running_usd,
           count(*) OVER so_far AS deposits_cnt
    FROM ({usd_ledger})
    WINDOW so_far AS (PARTITION BY player_id, month ORDER BY seq_no)
)
SELECT * FROM running WHERE running_usd >= 1000
QUALIFY row_number() OVER (PARTITION BY player_id, month ORDER BY seq_no) = 1

-- uses: complete_transactions
SELECT *, count(*) OVER (PARTITION BY kind, id) AS copies
FROM complete_transactions
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY seq_no) = 1

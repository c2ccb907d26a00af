-- uses: csv_violations
SELECT record_id, delivery_date,
       CASE table_name WHEN 'deposits' THEN 'deposit' WHEN 'withdrawals' THEN 'withdrawal' ELSE 'bet' END AS kind,
       try_cast(fields[1] AS BIGINT) AS id, try_cast(fields[2] AS BIGINT) AS player_id,
       try_cast(fields[3] AS DATE) AS txn_date,
       try_cast(fields[list_position(column_names, 'provider_id')] AS BIGINT) AS provider_id,
       try_cast(fields[list_position(column_names, 'amount')] AS DECIMAL(18, 2)) AS amount,
       fields[list_position(column_names, 'currency')][:3] AS currency,
       try_cast(fields[7] AS BIGINT) AS game_id
FROM split_records ANTI JOIN csv_violations USING (record_id)
WHERE table_name IN ('deposits', 'withdrawals', 'games')

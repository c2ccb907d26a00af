WITH cells AS (
    SELECT 'txn_feed' AS feed, *
    FROM (SELECT seq_no, COLUMNS(* EXCLUDE (seq_no, game_id))::VARCHAR,
                 if(kind = 'bet', game_id::VARCHAR, 'not needed') AS game_id FROM txn_feed)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (seq_no))))
    UNION ALL
    SELECT 'player_feed', * FROM (SELECT seq_no, COLUMNS(* EXCLUDE (seq_no))::VARCHAR FROM player_feed)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (seq_no))))
    UNION ALL
    SELECT 'rate_feed', * FROM (SELECT seq_no, COLUMNS(* EXCLUDE (seq_no))::VARCHAR FROM rate_feed)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (seq_no))))
)
SELECT DISTINCT feed, seq_no, column_name, if(text IS NULL, 'not_null', 'length') AS rule, length(text) AS text_length
FROM cells
WHERE text IS NULL
   OR length(rtrim(text, ' '))
      > CASE column_name WHEN 'currency' THEN 3 WHEN 'country' THEN 2 WHEN 'registration_type' THEN 20 END

WITH frequencies AS (
    SELECT column_name, text, count(*) AS n
    FROM (SELECT COLUMNS(*)::VARCHAR FROM txn_feed)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (seq_no, received_at))))
    GROUP BY ALL
)
SELECT column_name, (SELECT count(*) FROM txn_feed) AS row_cnt,
       coalesce(max(n) FILTER (text IS NULL), 0) AS null_cnt, count(text) AS distinct_cnt,
       coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_value_cnt,
       max(length(text)) FILTER (column_name IN ('kind', 'currency')) AS max_length
FROM (SELECT unnest(['kind', 'id', 'player_id', 'txn_date', 'provider_id', 'amount', 'currency', 'game_id'])
             AS column_name)
LEFT JOIN frequencies USING (column_name)
GROUP BY column_name

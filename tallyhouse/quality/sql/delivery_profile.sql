-- uses: csv_violations
WITH sound AS (
    SELECT record_id,
           row_number() OVER (PARTITION BY table_name, key, delivery_date ORDER BY record_id) AS place_in_file,
           row_number() OVER (PARTITION BY table_name, key ORDER BY delivery_date, record_id) AS place_overall
    FROM (SELECT *, if(table_name = 'currency_rates', trim(fields[1]) || fields[2][:3],
                       try_cast(fields[1] AS BIGINT)::VARCHAR) AS key
          FROM split_records ANTI JOIN csv_violations USING (record_id))
)
SELECT delivery_date, table_name, count(record_id) AS record_cnt,
       count(record_id) - count(place_in_file) AS malformed_cnt,
       count(*) FILTER (place_in_file > 1) AS repeated_cnt,
       count(*) FILTER (place_in_file = 1 AND place_overall > 1) AS resent_cnt,
       count(*) FILTER (place_overall = 1) AS new_cnt
FROM (SELECT DISTINCT delivery_date, table_name FROM csv_records JOIN file_layouts ON file_name = table_name || '.csv')
LEFT JOIN split_records USING (delivery_date, table_name)
LEFT JOIN sound USING (record_id)
GROUP BY ALL

-- uses: split_records
WITH cells AS (
    SELECT *, trim(text, ' ') AS bare,
           CASE WHEN column_name LIKE '%name' THEN 100 WHEN column_name = 'registration_type' THEN 20
                WHEN column_name = 'currency' THEN 3 WHEN column_name = 'country' THEN 2 END AS max_length
    FROM (SELECT delivery_date, table_name, record_id, unnest(column_names) AS column_name, unnest(fields) AS text
          FROM split_records WHERE fields IS NOT NULL)
)
SELECT delivery_date, table_name, record_id, column_name, if(max_length IS NULL, 'type', 'length') AS rule
FROM cells
WHERE NOT CASE
    WHEN max_length IS NOT NULL THEN length(rtrim(text, ' ')) <= max_length
    WHEN column_name LIKE '%id' THEN bare ~ '^[+-]?[0-9]+$' AND try_cast(bare AS BIGINT) IS NOT NULL
    WHEN column_name LIKE '%date'
        THEN bare ~ '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' AND bare >= '0001' AND try_cast(bare AS DATE) IS NOT NULL
    WHEN NOT bare ~ '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$' THEN false
    WHEN column_name = 'amount' THEN try_cast(bare AS DECIMAL(18, 2)) IS NOT NULL
    ELSE try_cast(bare AS DECIMAL(18, 6)) IS NOT NULL
END
UNION ALL
SELECT delivery_date, table_name, record_id, NULL, 'field_count' FROM split_records WHERE fields IS NULL
UNION ALL
SELECT delivery_date, table_name, NULL, NULL, 'missing_file'
FROM (SELECT delivery_date, list(DISTINCT file_name) AS files FROM csv_records GROUP BY ALL)
JOIN file_layouts ON NOT list_contains(files, table_name || '.csv')

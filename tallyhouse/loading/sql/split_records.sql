-- uses: file_layouts
SELECT record_id, delivery_date, table_name, column_names,
       if(len(parts) = len(column_names),
          [if(part LIKE '"%"', replace(part[2:-2], '""', '"'), part) FOR part IN parts], NULL) AS fields
FROM (SELECT *, regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS parts
      FROM csv_records
      QUALIFY record_id > min(record_id) OVER (PARTITION BY delivery_date, file_name))
JOIN file_layouts ON file_name = table_name || '.csv'

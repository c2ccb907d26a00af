-- uses: split_records
SELECT record_id, delivery_date, table_name, fields IS NOT NULL AS well_shaped,
       fields[1] AS field_1, fields[2] AS field_2, fields[3] AS field_3, fields[4] AS field_4,
       fields[5] AS field_5, fields[6] AS field_6, fields[7] AS field_7
FROM split_records

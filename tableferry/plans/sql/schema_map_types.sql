SELECT data_type,
       CASE data_type WHEN 'INTEGER' THEN 'INT64' WHEN 'DOUBLE' THEN 'FLOAT64' WHEN 'NUMBER' THEN 'NUMERIC'
                      WHEN 'VARCHAR' THEN 'STRING' WHEN 'TEXT' THEN 'STRING' WHEN 'VARIANT' THEN 'STRING'
                      ELSE data_type END AS target_type,
       data_type IN ('INTEGER', 'DOUBLE', 'NUMBER', 'VARCHAR', 'TEXT', 'VARIANT') AS mapped
FROM (SELECT DISTINCT data_type FROM catalog_columns)

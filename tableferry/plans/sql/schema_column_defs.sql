WITH cols AS (SELECT DISTINCT * FROM catalog_columns),
base AS (SELECT DISTINCT table_schema, table_name FROM catalog_tables WHERE table_type = 'BASE TABLE')
SELECT c.table_schema, c.table_name, c.ordinal_position, c.column_name,
       c.column_name || ' ' ||
       CASE c.data_type WHEN 'INTEGER' THEN 'INT64' WHEN 'DOUBLE' THEN 'FLOAT64' WHEN 'NUMBER' THEN 'NUMERIC'
                        WHEN 'VARCHAR' THEN 'STRING' WHEN 'TEXT' THEN 'STRING' WHEN 'VARIANT' THEN 'STRING'
                        ELSE c.data_type END ||
       CASE WHEN c.is_nullable = 'NO' THEN ' NOT NULL' ELSE '' END AS column_def
FROM cols c JOIN base b ON c.table_schema = b.table_schema AND c.table_name = b.table_name

WITH cols AS (SELECT DISTINCT * FROM catalog_columns)
SELECT data_type,
       CAST(count(DISTINCT column_id) AS BIGINT) AS num_columns,
       CAST(count(DISTINCT (table_schema, table_name)) AS BIGINT) AS num_tables
FROM cols
WHERE data_type NOT IN ('INTEGER', 'NUMBER', 'DOUBLE', 'FLOAT', 'VARCHAR', 'TEXT', 'VARIANT', 'OBJECT', 'DATE',
                        'TIMESTAMP_NTZ', 'TIMESTAMP_TZ', 'BOOLEAN', 'BINARY', 'ARRAY')
GROUP BY data_type

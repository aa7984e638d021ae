WITH cols AS (SELECT DISTINCT * FROM catalog_columns),
typed AS (
  SELECT *, CASE data_type
      WHEN 'INTEGER' THEN 'bigint'
      WHEN 'NUMBER' THEN 'decimal(' || coalesce(numeric_precision, 38) || ',' || coalesce(numeric_scale, 9) || ')'
      WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'double'
      WHEN 'VARCHAR' THEN 'string' WHEN 'TEXT' THEN 'string' WHEN 'VARIANT' THEN 'string' WHEN 'OBJECT' THEN 'string'
      WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP_NTZ' THEN 'timestamp_ntz' WHEN 'TIMESTAMP_TZ' THEN 'timestamp'
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BINARY' THEN 'binary' WHEN 'ARRAY' THEN 'array<string>'
    END AS spark_type
  FROM cols)
SELECT column_id, table_schema, table_name, column_name, data_type, spark_type,
       spark_type IS NOT NULL AS mapped, is_nullable <> 'NO' AS nullable
FROM typed

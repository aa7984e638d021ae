WITH m AS (
  SELECT CASE WHEN schema_name IS NULL OR schema_name = '' THEN 'SALES_0000' ELSE schema_name END AS table_schema,
         source_tab AS table_name,
         CASE WHEN destination_tab = '' THEN NULL ELSE destination_tab END AS d,
         CASE WHEN partition_col = '' THEN NULL ELSE partition_col END AS p
  FROM copy_manifest),
per_key AS (
  SELECT table_schema, table_name,
         CASE WHEN count(DISTINCT d) = 1 THEN max(d) ELSE table_name END AS target,
         CASE WHEN count(DISTINCT p) + max(CASE WHEN p IS NULL THEN 1 ELSE 0 END) = 1 THEN max(p) END AS partition_column
  FROM m GROUP BY table_schema, table_name),
scope AS (
  SELECT DISTINCT t.table_schema, t.table_name FROM catalog_tables t
  WHERE t.table_type = 'BASE TABLE'
    AND EXISTS (SELECT 1 FROM m WHERE m.table_schema = t.table_schema AND m.table_name = t.table_name)),
cols AS (SELECT DISTINCT * FROM catalog_columns),
base AS (SELECT DISTINCT table_schema, table_name FROM catalog_tables WHERE table_type = 'BASE TABLE'),
defs AS (
  SELECT c.table_schema, c.table_name, c.ordinal_position,
         c.column_name || ' ' ||
         CASE c.data_type WHEN 'INTEGER' THEN 'INT64' WHEN 'DOUBLE' THEN 'FLOAT64' WHEN 'NUMBER' THEN 'NUMERIC'
                          WHEN 'VARCHAR' THEN 'STRING' WHEN 'TEXT' THEN 'STRING' WHEN 'VARIANT' THEN 'STRING'
                          ELSE c.data_type END ||
         CASE WHEN c.is_nullable = 'NO' THEN ' NOT NULL' ELSE '' END AS column_def
  FROM cols c JOIN base b ON c.table_schema = b.table_schema AND c.table_name = b.table_name),
lists AS (
  SELECT table_schema, table_name, string_agg(column_def, ', ' ORDER BY ordinal_position, column_def) AS column_list
  FROM defs GROUP BY table_schema, table_name)
SELECT s.table_schema, s.table_name,
       'CREATE OR REPLACE TABLE ' || s.table_schema || '.' || k.target || ' (' || coalesce(l.column_list, '') || ')' ||
       CASE WHEN k.partition_column IS NOT NULL THEN ' PARTITION BY ' || k.partition_column ELSE '' END AS ddl
FROM scope s
JOIN per_key k ON k.table_schema = s.table_schema AND k.table_name = s.table_name
LEFT JOIN lists l ON l.table_schema = s.table_schema AND l.table_name = s.table_name

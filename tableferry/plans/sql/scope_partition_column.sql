WITH m AS (
  SELECT CASE WHEN schema_name IS NULL OR schema_name = '' THEN 'SALES_0000' ELSE schema_name END AS table_schema,
         source_tab AS table_name,
         CASE WHEN partition_col = '' THEN NULL ELSE partition_col END AS p
  FROM copy_manifest),
choice AS (
  SELECT table_schema, table_name,
         count(DISTINCT p) + max(CASE WHEN p IS NULL THEN 1 ELSE 0 END) AS entries, max(p) AS p
  FROM m GROUP BY table_schema, table_name),
scope AS (
  SELECT DISTINCT t.table_schema, t.table_name FROM catalog_tables t
  WHERE t.table_type = 'BASE TABLE'
    AND EXISTS (SELECT 1 FROM m WHERE m.table_schema = t.table_schema AND m.table_name = t.table_name))
SELECT s.table_schema, s.table_name,
       CASE WHEN c.entries = 1 THEN c.p END AS partition_column,
       c.entries > 1 AS conflict
FROM scope s JOIN choice c ON s.table_schema = c.table_schema AND s.table_name = c.table_name

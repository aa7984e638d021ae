WITH m AS (
  SELECT entry_id,
         CASE WHEN schema_name IS NULL OR schema_name = '' THEN 'SALES_0000' ELSE schema_name END AS table_schema,
         source_tab AS table_name, coalesce(destination_tab, '') AS destination,
         CASE WHEN partition_col = '' THEN NULL ELSE partition_col END AS p
  FROM copy_manifest),
found AS (
  SELECT table_schema, table_name, bool_or(table_type = 'BASE TABLE') AS is_base
  FROM catalog_tables GROUP BY table_schema, table_name),
choice AS (
  SELECT table_schema, table_name,
         count(DISTINCT p) + max(CASE WHEN p IS NULL THEN 1 ELSE 0 END) > 1 AS conflicting
  FROM m GROUP BY table_schema, table_name),
cols AS (SELECT DISTINCT table_schema, table_name, lower(column_name) AS lc FROM catalog_columns)
SELECT m.entry_id, m.table_schema, m.table_name,
  CASE
    WHEN m.table_name = '' THEN 'empty_table'
    WHEN f.table_name IS NULL THEN 'not_found'
    WHEN NOT f.is_base THEN 'not_base_table'
    WHEN c.conflicting THEN 'conflict'
    WHEN m.p IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cols k WHERE k.table_schema = m.table_schema
                                         AND k.table_name = m.table_name AND k.lc = lower(m.p)) THEN 'bad_partition'
    WHEN EXISTS (SELECT 1 FROM m e WHERE e.entry_id < m.entry_id AND e.table_schema = m.table_schema
                 AND e.table_name = m.table_name AND e.destination = m.destination
                 AND e.p IS NOT DISTINCT FROM m.p) THEN 'repeat'
    ELSE 'ok' END AS verdict
FROM m
LEFT JOIN found f ON f.table_schema = m.table_schema AND f.table_name = m.table_name
LEFT JOIN choice c ON c.table_schema = m.table_schema AND c.table_name = m.table_name

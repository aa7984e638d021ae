SELECT t.table_schema, t.table_catalog, t.table_name
FROM catalog_tables t
WHERE t.table_type = 'BASE TABLE'
  AND EXISTS (SELECT 1 FROM catalog_columns c WHERE c.table_schema = t.table_schema AND c.table_name = t.table_name)

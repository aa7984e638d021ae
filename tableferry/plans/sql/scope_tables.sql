SELECT t.table_catalog, t.table_schema, t.table_name, t.table_id
FROM catalog_tables t
WHERE t.table_type = 'BASE TABLE'
  AND EXISTS (SELECT 1 FROM copy_manifest m
              WHERE CASE WHEN m.schema_name IS NULL OR m.schema_name = '' THEN 'SALES_0000' ELSE m.schema_name END = t.table_schema
                AND m.source_tab = t.table_name)

SELECT DISTINCT t.table_schema
FROM catalog_tables t
WHERE t.table_type = 'BASE TABLE'
  AND t.table_schema IN (SELECT CASE WHEN schema_name IS NULL OR schema_name = '' THEN 'SALES_0000' ELSE schema_name END
                         FROM copy_manifest)
